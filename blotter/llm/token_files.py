"""Tokenize a corpus into flat token files for training, and count the tokens actually written."""

import base64
import hashlib
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, substring_index

from blotter.llm.corpus import scan, utf8
from blotter.llm.frames import materialize
from blotter.llm.token_counts import count_tokens
from blotter.runtime import resolve_output_dir, repartition_if_small
from blotter.sources.files import Files
from blotter.sources.listing import WRITE_BUFFER_BYTES, resolve_filesystem

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex used by the public byte-level BPE vocabularies with 50,256 ranks.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """Merge ranks and pre-tokenization regex for a byte-level BPE tokenizer."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a vocabulary from a rank file, defaulting to `DEFAULT_VOCABULARY` under `$TOKENIZER_DIR`."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            pattern,
        )

    @property
    def separator(self) -> int:
        """The end-of-document token id, one greater than the highest ordinary token id."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> str:
        return "<u2" if self.separator < 1 << 16 else "<u4"

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def _write_file(
    shared: Broadcast, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary, (filesystem, path) = Vocabulary(**shared.value), resolve_filesystem(
        folder
    )
    encoding = vocabulary.encoding()
    separator = vocabulary.separator
    dtype = vocabulary.dtype
    temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
    checksum = hashlib.sha256()
    doc_ids = []
    with filesystem.open_output_stream(
        temp_path, buffer_size=WRITE_BUFFER_BYTES
    ) as stream:
        for batch in batches:
            doc_ids += batch["doc_id"].to_pylist()
            checksum.update(batch["task"].to_numpy())
            for text in batch["text"]:
                tokens = np.array(
                    [
                        *encoding.encode_ordinary(
                            text.as_py().decode(errors="replace")
                        ),
                        separator,
                    ],
                    dtype,
                )
                stream.write(tokens)
                checksum.update(tokens)
    file_name = f"{checksum.hexdigest()[:32]}.bin"
    filesystem.move(temp_path, f"{path}/{file_name}")
    if doc_ids:
        locations = {
            "name": [file_name] * len(doc_ids),
            "position": np.arange(len(doc_ids)),
        }
        yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), **locations})


def write_token_files(
    docs_df: DataFrame, folder: str, vocabulary: Vocabulary
) -> DataFrame:
    """Write each document's tokens, followed by a separator, to a new `folder` with one file per task.

    Each file is renamed to its checksum once complete, so task retries are idempotent.
    Returns each `doc_id` with its file `name` and its `position` among that file's documents.
    """
    files = Files(docs_df.sparkSession, str(folder))
    files.create(
        "FORMAT",
        f"little-endian {np.dtype(vocabulary.dtype).name}; {vocabulary.separator} ends a document",
    )
    repartitioned_df = repartition_if_small(docs_df.select("doc_id", "text"))
    texts_df = repartitioned_df.select(
        "doc_id", utf8().alias("text"), spark_partition_id().alias("task")
    )
    # The vocabulary is safe to broadcast because its size is independent of the corpus.
    write_partition = partial(
        _write_file,
        docs_df.sparkSession.sparkContext.broadcast(vars(vocabulary)),
        files.uri,
    )
    return materialize(
        texts_df.mapInArrow(write_partition, "doc_id long, name string, position long")
    )


def run_token_counts(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Write the documents to token files, then scan the files for separators to get each document's `n_tokens`.

    Null and empty texts have zero tokens, long texts are not truncated, and special-token strings are encoded as
    ordinary text. Rows with null or duplicate ids are preserved. Other columns are ignored, and empty input
    produces no rows.
    """
    vocabulary = Vocabulary.read(vocabulary_path)
    output_dir = resolve_output_dir(spark, output_dir)
    locations_df = write_token_files(
        scan(spark, folder, "documents"), output_dir, vocabulary
    )
    counts_df = count_tokens(spark, output_dir, vocabulary.separator, vocabulary.dtype)
    keyed_counts_df = counts_df.withColumn("name", substring_index("file", "/", -1))
    return keyed_counts_df.join(locations_df, ["name", "position"]).select(
        "doc_id", "n_tokens", "terminated"
    )
