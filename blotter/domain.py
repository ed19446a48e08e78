"""Domain constants for the incident records, shared by all jobs."""

from datetime import date

# The five boroughs, ordered by the codes 1 to 5 used in manual entries.
BOROUGHS = ("BROOKLYN", "MANHATTAN", "BRONX", "QUEENS", "STATEN ISLAND")

# Placeholder coordinates for incidents ingested without a location.
IMPORTED_COORDINATES = (980061, 200006)
TYPED_COORDINATES = (123, 456)

# Sentinel id for labels missing from the catalogs.
UNKNOWN_ID = -1

# Default year for daily documents and report requests, which do not include one.
DEFAULT_YEAR = 2012

# By default, models train on data up to the end of DEFAULT_YEAR.
DEFAULT_CUTOFF = date(DEFAULT_YEAR + 1, 1, 1)

# The two definitions of grand larceny: the category name, and the exclusive upper bound of its offence ids.
GRAND_LARCENY = "grand larceny"
GRAND_LARCENY_ID_LIMIT = 44
