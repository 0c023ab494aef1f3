"""Column expressions that read the all-string landing columns.

Every function takes and returns a Column (or a column name) and stays inside
Spark's built-in expressions, so it runs in whole-stage codegen and behaves the
same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Integer text: optional spaces, optional sign, digits, an optional fraction that is cut off.
INTEGER_TEXT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# Number text: decimal with optional exponent, or the literals NaN / Infinity / inf.
NUMBER_TEXT = (
    r"^\s*([+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
    r"|(?i:nan|inf|infinity)))\s*$"
)

# Exact membership date text.
DATE_TEXT = r"^\d{8}$"
DATE_FORMAT = "yyyyMMdd"

# Blank: empty or only white space.
BLANK_TEXT = r"^\s*$"

# Fields of an event payload; 'offer id' (with a space) is an older spelling of offer_id.
PAYLOAD_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("offer_id", T.StringType()),
            T.StructField("offer id", T.StringType()),
            T.StructField("amount", T.DoubleType()),
            T.StructField("reward", T.DoubleType()),
        ]
    )
)

# The common payloads, an offer with or without a reward and an amount alone. A JSON parser reads
# them alike, at several times the cost.
OFFER_PAYLOAD = r"""^\{(['"])offer[ _]id\1: (['"])(\w+)\2(?:, (['"])reward\4: (0|[1-9]\d{0,8}))?\}\z"""
AMOUNT_PAYLOAD = r"""^\{(['"])amount\1: ((?:0|[1-9]\d{0,14})(?:\.\d{1,15})?)\}\z"""

# Text of a JSON number, truth value, list or object, which a string field reads as well.
NOT_A_STRING = r"^(?:-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false|[\[{].*)$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnOrName) -> Column:
    """True for an empty or all-white-space string, false otherwise (null stays null)."""
    return _col(c).rlike(BLANK_TEXT)


def is_missing(c: ColumnOrName) -> Column:
    """True when the value is null, empty or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_TEXT)


def blank_as_null(c: ColumnOrName) -> Column:
    """The value, or null when it is empty or only white space."""
    c = _col(c)
    return F.when(~c.rlike(BLANK_TEXT), c)


def read_int(c: ColumnOrName) -> Column:
    """Integer text as an int: '45.7' is 45, ' 5 ' is 5; '1e2', 'abc' and overflow give null."""
    digits = F.regexp_extract(_col(c), INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("int"))


def read_double(c: ColumnOrName) -> Column:
    """Trimmed number text as a double; exponents and NaN/Infinity are accepted, other text is null."""
    text = F.regexp_extract(_col(c), NUMBER_TEXT, 1)
    return F.when(text != "", text.try_cast("double"))


def read_time(c: ColumnOrName) -> Column:
    """Event time text (an hour offset) as a double; '168.0' and ' 168 ' are 168, 'NaN' and 'inf' null."""
    return _finite(read_double(c))


def read_member_date(c: ColumnOrName) -> Column:
    """Exact yyyyMMdd text as a date; impossible or otherwise written dates are null."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, DATE_FORMAT))


def is_bad_date(c: ColumnOrName) -> Column:
    """True for a present value that is not a valid yyyyMMdd date."""
    c = _col(c)
    return ~is_missing(c) & read_member_date(c).isNull()


def strict_gender(c: ColumnOrName) -> Column:
    """The raw value when it is exactly 'M' or 'F', else null."""
    c = _col(c)
    return F.when(c.isin("M", "F"), c)


def normalize_label(c: ColumnOrName) -> Column:
    """Trimmed and upper-cased text, as used for offer types."""
    return F.upper(F.trim(_col(c)))


def _quoted_text(value: Column, text: Column) -> Column:
    """value, unless it is a number, truth value, list or object that text holds without quotes."""
    quoted = [text.contains(F.concat(F.lit(q), value, F.lit(q))) for q in ("'", '"')]
    return F.when(quoted[0] | quoted[1] | ~value.rlike(NOT_A_STRING), value)


def _finite(number: Column) -> Column:
    return F.when(F.abs(number) < float("inf"), number)  # NaN counts as the largest number


def parse_payload(c: ColumnOrName) -> Column:
    """Payload text as a struct of offer_id, amount and reward.

    Names and strings may use single or double quotes. Text that is not one
    object and nothing else, or that holds a bare None, gives null; a field of
    the wrong type alone is null. offer_id is the payload's offer_id, else its
    'offer id'. The reward is truncated toward zero to an int.
    """
    text = _col(c)
    # As the first of two list elements, an object that other text follows is a syntax error or
    # closes the list early; the second element holds the text's length, so it is there unchanged.
    length = F.char_length(text)
    objects = F.from_json(
        F.concat(F.lit("["), text, F.lit(', {"amount": '), length.cast("string"), F.lit("}]")),
        PAYLOAD_SCHEMA,
        {"allowNonNumericNumbers": "false"},
    )

    def fields(parsed: Column) -> Column:
        payload = F.get(parsed, F.lit(0))
        offer_ids = [_quoted_text(payload.getField(name), text) for name in ("offer_id", "offer id")]
        read = F.struct(
            F.coalesce(*offer_ids).alias("offer_id"),
            _finite(payload.getField("amount")).alias("amount"),
            _finite(payload.getField("reward")).try_cast("int").alias("reward"),
        )
        return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1)).getField("amount") == length), read)

    def plain(offer_id: Column, amount: Column, reward: Column) -> Column:
        return F.struct(
            offer_id.cast("string").alias("offer_id"),
            amount.try_cast("double").alias("amount"),
            reward.try_cast("int").alias("reward"),
        )

    none = F.lit(None)
    offer_id, reward = (F.regexp_extract(text, OFFER_PAYLOAD, group) for group in (3, 5))
    reward = F.when(reward != "", reward)  # a failed cast is slow
    return (
        F.when(text.rlike(OFFER_PAYLOAD), plain(offer_id, none, reward))
        .when(text.rlike(AMOUNT_PAYLOAD), plain(none, F.regexp_extract(text, AMOUNT_PAYLOAD, 2), none))
        # The function's argument stands for the parsed text, which is then parsed once for all its uses.
        .otherwise(F.get(F.transform(F.array(objects), fields), F.lit(0)))
    )


def parse_channel_list(c: ColumnOrName) -> Column:
    """A list text such as "['web', 'email']" as an array; text that is not a list is null."""
    text = _col(c)
    # The second element tells whether the first one ends where the text does, as in parse_payload.
    length = F.char_length(text).cast("string")
    lists = F.from_json(
        F.concat(F.lit("["), text, F.lit(", ["), length, F.lit("]]")), T.ArrayType(T.ArrayType(T.StringType()))
    )
    whole = (F.size(lists) == 2) & (F.get(F.get(lists, F.lit(1)), F.lit(0)) == length)
    return F.when(whole, F.get(lists, F.lit(0)))


def split_raw_channels(c: ColumnOrName) -> Column:
    """The raw list text split at each comma, keeping brackets, quotes and spaces."""
    return F.split(_col(c), ",")
