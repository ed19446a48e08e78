"""Character encoding detection for XML files, based on their leading bytes."""

import codecs
import re

HEAD_BYTES = 1024

# Leading bytes that identify a Unicode encoding: a byte-order mark (BOM) or the start of an XML declaration.
_ENCODING_SIGNATURES = {
    codecs.BOM_UTF8: "UTF-8",
    codecs.BOM_UTF32_LE: "UTF-32LE",
    codecs.BOM_UTF32_BE: "UTF-32BE",
    codecs.BOM_UTF16_LE: "UTF-16LE",
    codecs.BOM_UTF16_BE: "UTF-16BE",
    b"<\0?\0": "UTF-16LE",
    b"\0<\0?": "UTF-16BE",
}
_ENCODING_DECLARATION_PATTERN = re.compile(
    r"""\ufeff?<\?xml\s[^>]*?\bencoding\s*=\s*["']([A-Za-z][\w.-]*)["']""", re.ASCII
)


def detect_encoding(head: bytes, encoding: str | None = None) -> tuple[str | None, str]:
    """Return the codec and encoding name for a file.

    The order of precedence is `encoding`, the XML declaration, the byte signature, then UTF-8.
    The codec is None if the encoding is unknown or conflicts with the file's leading bytes, `head`.
    """
    detected = next(
        (
            name
            for signature, name in _ENCODING_SIGNATURES.items()
            if head.startswith(signature)
        ),
        None,
    )
    family = detected and detected.removesuffix("LE").removesuffix("BE")
    declaration = _ENCODING_DECLARATION_PATTERN.match(
        head.decode(detected or "latin-1", "ignore")
    )
    name = encoding or (declaration[1] if declaration else family or "UTF-8")
    try:
        codec = codecs.lookup(detected or name).name
        if detected and codecs.lookup(name).name not in (
            codec,
            codecs.lookup(family).name,
        ):
            return None, name
        decoded_head = head.decode(codec, "replace")
    except (LookupError, UnicodeError):
        return None, name
    return (
        None
        if declaration and not _ENCODING_DECLARATION_PATTERN.match(decoded_head)
        else codec
    ), name


def decode_document(
    content: bytes, encoding: str | None = None
) -> tuple[str | None, str]:
    """Decode a file and return its text and encoding name.

    The text is None if the bytes are invalid in that encoding or conflict with it. Characters are never replaced.
    """
    codec, name = detect_encoding(content[:HEAD_BYTES], encoding)
    if codec is None:
        return None, name
    try:
        text = content.decode(codec)
        text.encode()
    except UnicodeError:
        return None, name
    return text, name
