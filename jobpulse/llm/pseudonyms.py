"""Format-preserving pseudonyms for personal numbers and dates in texts.

Every value that passes its kind's validation is moved by a keyed Feistel network to
another valid value of the same format. The network is a permutation, so different
values stay different and equal values stay linked across documents, while nobody
without the key can tell which value stood there.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

#: One pattern per kind of value, in the order in which they are tried.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\d/-]|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = (
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)"
    r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
)
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
ANY = rf"{EMAIL}|(?=[\d+(])(?:{'|'.join((ADDRESS, DATE, SOCIAL, PHONE, CARD))})"

FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # to 2099-12-31: 17 * 4297 days


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def feistel(high: Column, low: Column, highs: Column, lows: Column, key: str, kind: str) -> Column:
    """The pair that (high, low) becomes: a permutation of [0, highs) x [0, lows).

    Rounds add a keyed digest of one half to the other in turn, modulo its size.
    """

    def digest(i: Column, half: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), F.lit(kind), highs.cast("string"), lows.cast("string"), i, half)
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")

    def step(pair: Column, i: Column) -> Column:
        a, b = pair["high"], pair["low"]
        return F.when(
            i % 2 == 0, F.struct(((a + digest(i, b)) % highs).alias("high"), b.alias("low"))
        ).otherwise(F.struct(a.alias("high"), ((b + digest(i, a)) % lows).alias("low")))

    start = F.struct(high.cast("bigint").alias("high"), low.cast("bigint").alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def padded(number: Column, width: Column) -> Column:
    return F.lpad(number.cast("string"), width, F.lit("0"))


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36), one to one."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    size = [F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("bigint") for n in (left, right)]
    pair = feistel(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, right), *size, key, kind)
    return bind(pair, lambda p: F.concat(padded(p["high"], left), padded(p["low"], right)))


def check_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10 of digits, whose last one counts once."""

    def worth(digit: Column, i: Column) -> Column:
        d = digit.cast("int")
        twice = (F.length(digits) - i) % 2 == 0
        return F.when(twice, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    values = F.transform(F.split(digits, ""), worth)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10


def in_format(value: Column, digits: Column) -> Column:
    """value with its digits replaced, in order, by those of `digits`."""

    def put(done: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(
                done["text"], F.when(is_digit, F.substring(digits, done["used"] + 1, F.lit(1))).otherwise(char)
            ).alias("text"),
            (done["used"] + is_digit.cast("int")).alias("used"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return F.aggregate(F.split(value, ""), start, put)["text"]


def card(value: Column, key: str) -> Column:
    """A card number with a right check digit becomes another such number."""

    def moved(digits: Column) -> Column:
        body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        whole = bind(body, lambda b: F.concat(b, ((10 - check_sum(F.concat(b, F.lit("0")))) % 10).cast("string")))
        return F.when(check_sum(digits) == 0, in_format(value, whole))

    return bind(F.regexp_replace(value, r"\D", ""), moved)


def phone(value: Column, key: str) -> Column:
    """The digits become others, but for the first one of an international number.

    Where a country code ends can't be told without separators, so its first digit alone
    is kept: a number has one pseudonym, however it is written.
    """
    code = F.regexp_extract(value, r"^\+\d", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, in_format(rest, permuted_digits(F.regexp_replace(rest, r"\D", ""), key, "phone")))


def address(value: Column, key: str) -> Column:
    """An IPv4 address whose four numbers are below 256 becomes another."""

    def moved(part: Column) -> Column:
        n = [F.element_at(part, i) for i in (1, 2, 3, 4)]
        size = F.lit(65536)
        pair = feistel(n[0] * 256 + n[1], n[2] * 256 + n[3], size, size, key, "address")
        numbers = [F.floor(pair["high"] / 256), pair["high"] % 256, F.floor(pair["low"] / 256), pair["low"] % 256]
        return F.when(F.array_max(part) < 256, F.concat_ws(".", *[x.cast("string") for x in numbers]))

    return bind(F.split(value, r"\.").cast("array<int>"), moved)


def social(value: Column, key: str) -> Column:
    """A social security number in the ranges that are issued becomes another."""

    def moved(n: Column) -> Column:
        area, group, serial = (F.element_at(n, i) for i in (1, 2, 3))
        place = area - 1 - (area > 666).cast("int")
        pair = feistel(place * 99 + group - 1, serial - 1, F.lit(898 * 99), F.lit(9999), key, "social")

        def written(p: Column) -> Column:
            at = F.floor(p["high"] / 99) + 1
            parts = (at + (at > 665).cast("int"), p["high"] % 99 + 1, p["low"] + 1)
            return F.concat_ws("-", *[padded(x, F.lit(w)) for x, w in zip(parts, (3, 2, 4), strict=True)])

        issued = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        return F.when(issued, bind(pair, written))

    return bind(F.split(value, "-").cast("array<int>"), moved)


def date(value: Column, key: str) -> Column:
    """A date from 1900 to 2099 becomes another, written alike.

    Dates with slashes are read month first, or day first where that fails, which it does
    after the 12th. Such a date is moved on until it falls after the 12th again, or its
    pseudonym could be read as that of a date written month first.
    """
    day = F.coalesce(*[F.try_to_date(value, f) for f in ("yyyy-MM-dd", "d.M.yyyy", "M/d/yyyy", "d/M/yyyy")])

    highs, lows = DAYS
    first = F.lit(FIRST_DAY).cast("date")
    day_first = value.contains("/") & F.try_to_date(value, "M/d/yyyy").isNull()

    def permuted(n: Column) -> Column:
        pair = feistel(F.floor(n / lows), n % lows, F.lit(highs), F.lit(lows), key, "date")
        return bind(pair, lambda p: (p["high"] * lows + p["low"]).cast("int"))

    def moved(d: Column) -> Column:
        n = F.date_diff(d, first)
        # three days in five are after the 12th, so nobody needs all the steps
        place = F.aggregate(
            F.sequence(F.lit(1), F.when(day_first, 60).otherwise(1)),
            n,
            lambda m, i: F.when((i > 1) & (F.dayofmonth(F.date_add(first, m)) > 12), m).otherwise(permuted(m)),
        )
        new = F.date_add(first, place)

        def written(x: Column) -> Column:
            wide = F.length(value) == 10
            month_first = F.try_to_date(value, "M/d/yyyy").isNotNull()
            return (
                F.when(value.contains("-"), F.date_format(x, "yyyy-MM-dd"))
                .when(value.contains("."), F.when(wide, F.date_format(x, "dd.MM.yyyy")).otherwise(F.date_format(x, "d.M.yyyy")))
                .when(month_first, F.when(wide, F.date_format(x, "MM/dd/yyyy")).otherwise(F.date_format(x, "M/d/yyyy")))
                .otherwise(F.when(wide, F.date_format(x, "dd/MM/yyyy")).otherwise(F.date_format(x, "d/M/yyyy")))
            )

        return F.when(n.between(0, highs * lows - 1), bind(new, written))

    return bind(day, moved)


def email(value: Column, key: str) -> Column:
    """An e-mail address has no number to permute: a keyed digest takes its place."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256)
    return F.concat(F.lit("u"), F.substring(digest, 1, 20), F.lit("@mail.invalid"))


KINDS = {EMAIL: email, ADDRESS: address, DATE: date, SOCIAL: social, PHONE: phone, CARD: card}


def pseudonym(value: Column, key: str) -> Column:
    """What stands for a match of ANY: its pseudonym, or itself if it isn't valid."""
    found = F.coalesce(
        *[F.when(F.regexp_like(value, F.lit(f"^(?:{pattern})$")), new(value, key)) for pattern, new in KINDS.items()]
    )
    return F.coalesce(found, value)


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts of docs with personal values replaced by pseudonyms.

    Card numbers, phone numbers, social security numbers, IPv4 addresses and dates
    are permuted within their format, e-mail addresses replaced by a keyed digest.
    The text is cut at the values, and put together again with their pseudonyms; all
    of it is column expressions in one scan without a shuffle.

    Returns the id, text and replaced, the number of values changed. A null text
    stays null, with 0 replaced. Numbers that fail their check stay as they are.
    """
    text = F.col(text_col)
    values = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    cut = docs.select(F.col(id_col), text.alias("whole"), values.alias("old"))
    new = cut.withColumn("new", F.transform("old", lambda v: pseudonym(v, key)))
    between = F.split("whole", ANY, -1)
    joined = F.concat(
        F.array_join(F.zip_with(F.slice(between, 1, F.size("new")), "new", lambda a, b: F.concat(a, b)), ""),
        F.element_at(between, -1),
    )
    changed = F.size(F.filter(F.arrays_zip("old", "new"), lambda p: p["old"] != p["new"]))
    return new.select(
        id_col,
        F.when(F.size("old") > 0, joined).otherwise(F.col("whole")).alias("text"),
        F.when(F.size("old") > 0, changed).otherwise(0).alias("replaced"),
    )
