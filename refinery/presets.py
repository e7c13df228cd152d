"""Default settings of the catalogue refinery: schemas, cleaning rules, CSV dialect and table layouts.

Every operator takes these as parameters, so a caller can swap any of them; the values here are the
ones the catalogue's export files and warehouse tables were designed around.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw layouts of the three exports, bound by position (header names are ignored).
BOOKS_SCHEMA = StructType(
    [
        StructField("isbn", StringType()),
        StructField("title", StringType()),
        StructField("author", StringType()),
        StructField("year", StringType()),
        StructField("publisher", StringType()),
        StructField("image_url_small", StringType()),
        StructField("image_url_medium", StringType()),
        StructField("image_url_large", StringType()),
    ]
)

READERS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("location", StringType()),
        StructField("age", StringType()),
    ]
)

RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("isbn", StringType()),
        StructField("book_rating", IntegerType()),
    ]
)

# Header names of the book export and the snake-case names they are renamed to, in file order.
BOOK_HEADER_RENAMES = {
    "ISBN": "isbn",
    "Book-Title": "title",
    "Book-Author": "author",
    "Year-Of-Publication": "year",
    "Publisher": "publisher",
    "Image-URL-S": "image_url_small",
    "Image-URL-M": "image_url_medium",
    "Image-URL-L": "image_url_large",
}

# The export dialect: a header line, commas, double quotes, quotes doubled inside quoted fields,
# line breaks allowed inside quotes. Empty fields, quoted or not, read as NULL; nothing is trimmed.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Quoted CSV output: every field quoted, inner quotes doubled, values written exactly as they are.
CSV_WRITE_QUOTED_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Mis-decoded accent fixes for titles, applied in this order, each to every occurrence.
# Patterns are literal text; "?" is a question mark. The order matters: rule 5 is a prefix of
# rules 6 to 13 and wins over them, and rule 18 runs last.
ENCODING_FIXES = (
    ("í²", "ò"),
    ("í¨", "è"),
    ("í¡", "à"),
    ("Ã?Â©", "é"),
    ("Ã?Â", "à"),
    ("Ã?Â¨", "è"),
    ("Ã?Âª", "ê"),
    ("Ã?Â«", "ë"),
    ("Ã?Â´", "ô"),
    ("Ã?Â®", "î"),
    ("Ã?Â¯", "ï"),
    ("Ã?Â¹", "ù"),
    ("Ã?Â§", "ç"),
    ("Ã³", "ó"),
    ("Ã±", "ñ"),
    ("Ã¡", "á"),
    ("Ã©", "é"),
    ("Ã", "í"),
)

# Characters deleted from titles, and literal replacements applied after that, in order.
TITLE_DELETED_CHARS = '\\"'
TITLE_REPLACEMENTS = (("&amp;", "&"), ("/", ", "))

# Broken field delimiter left inside a title when a record slid one field left.
SHIFT_DELIMITER = '";'

# Location labels: tokens that mean "no value", and short forms shown in upper case.
NOISE_TOKENS = ("n/a", "null", "none", "unknown", "", " ", "n/a,")
UPPERCASE_TOKENS = ("ny", "nyc", "la", "dc", "sf", "usa", "uk", "uae", "eu")
UNKNOWN_LABEL = "Unknown"

# Characters removed when a location part or alias becomes a match key.
KEY_DELETED_CHARS = ',"\\'

# Built-in country lookup, for callers without an alias table: alias spellings of three countries,
# and country names that are their own canonical spelling (alphabetical). Keys are lower-cased.
COUNTRY_ALIASES = {
    "USA": ("us", "usa", "u.s.a", "u.s.a.", "united states", "united states of america"),
    "UK": ("uk", "u.k", "u.k.", "united kingdom", "england", "northern ireland", "scotland", "wales"),
    "UAE": ("uae", "u.a.e", "u.a.e.", "united arab emirates"),
}
COUNTRY_NAMES = (
    "Afghanistan", "Albania", "Algeria", "Andorra", "Angola", "Argentina", "Armenia", "Australia",
    "Austria", "Azerbaijan", "Bahamas", "Bahrain", "Bangladesh", "Barbados", "Belarus", "Belgium",
    "Belize", "Benin", "Bermuda", "Bhutan", "Bolivia", "Bosnia And Herzegovina", "Botswana",
    "Brazil", "Brunei", "Bulgaria", "Burkina Faso", "Burma", "Cambodia", "Cameroon", "Canada",
    "Chad", "Chile", "China", "Colombia", "Congo", "Costa Rica", "Croatia", "Cuba", "Cyprus",
    "Czech Republic", "Denmark", "Djibouti", "Dominican Republic", "Ecuador", "Egypt",
    "El Salvador", "Eritrea", "Estonia", "Ethiopia", "Faroe Islands", "Fiji", "Finland", "France",
    "Gabon", "Georgia", "Germany", "Ghana", "Greece", "Guatemala", "Guinea", "Guyana", "Haiti",
    "Honduras", "Hong Kong", "Hungary", "Iceland", "India", "Indonesia", "Iran", "Iraq", "Ireland",
    "Israel", "Italy", "Jamaica", "Japan", "Jordan", "Kazakhstan", "Kenya", "Kiribati", "Kosovo",
    "Kuwait", "Kyrgyzstan", "Laos", "Latvia", "Lebanon", "Lesotho", "Liberia", "Libya",
    "Lithuania", "Luxembourg", "Macau", "Madagascar", "Malawi", "Malaysia", "Maldives", "Mali",
    "Malta", "Marshall Islands", "Mauritius", "Mexico", "Micronesia", "Moldova", "Monaco",
    "Mongolia", "Morocco", "Mozambique", "Myanmar", "Namibia", "Nepal", "Netherlands",
    "New Zealand", "Nicaragua", "Niger", "Nigeria", "North Korea", "Norway", "Oman", "Pakistan",
    "Palau", "Palestine", "Panama", "Papua New Guinea", "Paraguay", "Peru", "Philippines",
    "Poland", "Portugal", "Puerto Rico", "Qatar", "Romania", "Russia", "Rwanda", "Samoa",
    "San Marino", "Saudi Arabia", "Senegal", "Serbia", "Singapore", "Slovakia", "Slovenia",
    "Solomon Islands", "Somalia", "South Africa", "South Korea", "Spain", "Sri Lanka", "Sudan",
    "Suriname", "Swaziland", "Sweden", "Switzerland", "Syria", "Taiwan", "Tajikistan", "Tanzania",
    "Thailand", "Togo", "Tonga", "Trinidad And Tobago", "Tunisia", "Turkey", "Turkmenistan",
    "Uganda", "Ukraine", "Uruguay", "Uzbekistan", "Vanuatu", "Vatican City", "Venezuela",
    "Vietnam", "Yemen", "Zambia", "Zimbabwe",
)

# Reader ages outside [5, 100] are flagged, not removed.
AGE_ANOMALY_LOW = 5
AGE_ANOMALY_HIGH = 100

# Explicit ratings are 1 to 10; 0 records an interaction without a rating.
EXPLICIT_LOW = 1
EXPLICIT_HIGH = 10
RATING_LOW = 0
RATING_HIGH = 10


@dataclass(frozen=True)
class RangeLayout:
    """Fixed-width integer range partitions: [start, end) in steps, plus one overflow bucket."""

    column: str
    start: int
    end: int
    step: int
    bucket_column: str
    overflow: int | None = None

    @property
    def overflow_label(self) -> int:
        return self.start - self.step if self.overflow is None else self.overflow


BOOKS_DECADES = RangeLayout("year", 1800, 2030, 10, "year_bucket")
BOOKS_YEARS = RangeLayout("year", 1800, 2030, 1, "year_bucket")
READER_AGE_BANDS = RangeLayout("age", 0, 100, 10, "age_bucket")


# Declared warehouse schemas. The bucket column is added by the layout, after these.
BOOKS_TABLE_SCHEMA = StructType(
    [
        StructField("isbn", StringType()),
        StructField("title", StringType()),
        StructField("author", StringType()),
        StructField("year", LongType()),
        StructField("publisher", StringType()),
        StructField("image_url_small", StringType()),
        StructField("image_url_medium", StringType()),
        StructField("image_url_large", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

READERS_TABLE_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("location", StringType()),
        StructField("age", LongType()),
        StructField("age_anomaly", LongType()),
        StructField("city", StringType()),
        StructField("region", StringType()),
        StructField("country", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

RATINGS_TABLE_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("isbn", StringType()),
        StructField("book_rating", LongType()),
        StructField("ingested_at", TimestampType()),
    ]
)

# Rating change messages.
RATING_UPDATES_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("user_id", LongType()),
        StructField("isbn", StringType()),
        StructField("action", StringType()),
        StructField("book_rating", IntegerType()),
        StructField("event_time", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

# Messages arrive at most this late after the reader acted; stream state is kept a day beyond it.
MAX_CHANGE_DELAY = "4 days"
CHANGE_STATE_RETENTION = "5 days"
