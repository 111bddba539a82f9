"""Format-preserving pseudonyms for personal data, in Spark SQL functions only.

Card, phone, social security and bank account (IBAN) numbers, IP addresses, dates and
e-mail addresses are found and validated.  A keyed Feistel permutation then maps each value to another of
the same format.  Equal values get equal pseudonyms in every document, different
values stay different, and without the key nothing leads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
FOUND = "array<struct<kind:string,value:string,pseudonym:string>>"
FIRST_DAY = "1900-01-01"
YEARS, DAYS = 200, 365  # dates are permuted among this many days from FIRST_DAY on
LATE_DAYS = 221  # days after the twelfth of their month, in a year

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4}"
IP = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}"
CARD = r"\d(?:[ -]?\d){12,18}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
# After the first four, every group holds a digit, so that a word in capitals is not taken for one.
IBAN = r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]*\d)[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]*\d)[A-Z0-9]{1,3})?"
# A number is only looked at where no letter, digit or decimal point touches it.
FIND = rf"{EMAIL}|(?<![\w.+-])(?:{IBAN}|(?=[\d(+])(?:{PHONE}|{DATE}|{SOCIAL}|{IP}|{CARD}))(?![\w-]|\.\d)"


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits, up to 36."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half

    def swap(pair: Column) -> Column:
        return F.concat(F.lpad(pair["a"].cast("string"), half, "0"), F.lpad(pair["b"].cast("string"), rest, "0"))

    state = F.struct(
        F.substring(digits, F.lit(1), half).cast("long").alias("a"),
        F.substring(digits, half + 1, rest).cast("long").alias("b"),
    )
    sizes = [F.pow(F.lit(10.0), n).cast("long") for n in (half, rest)]
    return swap(_rounds(state, sizes[0], sizes[1], key, kind))


def _rounds(state: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """A keyed permutation of pairs (a, b) with a < left_size and b < right_size.

    Each turn adds a hash of one half to the other, which can be undone, so no two
    pairs meet.
    """

    def turn(pair: Column, number: Column) -> Column:
        def mix(half: Column, side: int) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(f"{key}|{kind}|{side}"), number, half), 256)
            return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")

        moved = F.struct(F.pmod(pair["a"] + mix(pair["b"], 0), left_size).alias("a"), pair["b"].alias("b"))
        return _let(moved, lambda p: F.struct(p["a"].alias("a"), F.pmod(p["b"] + mix(p["a"], 1), right_size).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), state, turn)


def _luhn(digits: Column, last_doubled: bool) -> Column:
    """The sum of the digits with every second one doubled, from the right."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place - 1, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == (0 if last_doubled else 1), twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _fill(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced one by one by those given."""
    pieces = F.split(F.regexp_replace(pattern, r"\d", "#"), "#", -1)
    numbers = F.concat(F.split(digits, ""), F.array(F.lit("")))
    return F.array_join(F.zip_with(pieces, F.slice(numbers, F.lit(1), F.size(pieces)), lambda p, n: F.concat(p, F.coalesce(n, F.lit("")))), "")


def _card(value: Column, key: str) -> Column:
    def renumber(digits: Column) -> Column:
        body = _permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return _let(body, lambda b: F.concat(b, F.pmod(-_luhn(b, True), F.lit(10)).cast("string")))

    return _fill(value, _let(F.regexp_replace(value, r"\D", ""), renumber))


def _phone(value: Column, key: str) -> Column:
    """The country code stays; the other digits are permuted."""
    code = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-]))?", 0)
    return F.concat(code, _let(F.substring(value, F.length(code) + 1, F.length(value)), lambda v: _fill(v, _permute_digits(F.regexp_replace(v, r"\D", ""), key, "phone"))))


def _ip(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    state = _let(parts, lambda p: F.struct((p[0] * 256 + p[1]).alias("a"), (p[2] * 256 + p[3]).alias("b")))
    size = F.lit(65536).cast("long")
    return _let(
        _rounds(state, size, size, key, "ip"),
        lambda p: F.concat_ws(".", F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256),
    )


def _social(value: Column, key: str) -> Column:
    """Another number that could have been issued: no area 000, 666 or from 900 on, no part all zeros."""
    part = F.transform(F.split(value, "-"), lambda p: p.cast("long"))
    area = _let(part, lambda p: (p[0] - F.when(p[0] > 666, 2).otherwise(1)) * 99 + p[1] - 1)
    state = F.struct(area.alias("a"), (F.substring(value, 8, 4).cast("long") - 1).alias("b"))

    def write(pair: Column) -> Column:
        area = F.floor(pair["a"] / 99) + 1
        numbers = (area + F.when(area >= 666, 1).otherwise(0), 3), (pair["a"] % 99 + 1, 2), (pair["b"] + 1, 4)
        return F.concat_ws("-", *[F.lpad(n.cast("string"), size, "0") for n, size in numbers])

    return _let(_rounds(state, F.lit(898 * 99).cast("long"), F.lit(9999).cast("long"), key, "social"), write)


def _rest_of_97(text: Column) -> Column:
    """Remainder by 97 of the number that a bank account's letters (A is 10) and digits spell."""

    def add(rest: Column, sign: Column) -> Column:
        value = F.conv(sign, 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), add)


def _plain_iban(value: Column) -> Column:
    return F.regexp_replace(value, " ", "")


def _iban(value: Column, key: str) -> Column:
    """The country and all letters stay; the account's digits are permuted and the check digits computed anew."""
    account = F.substring(value, F.lit(5), F.length(value))
    moved = _let(account, lambda a: _fill(a, _permute_digits(F.regexp_replace(a, r"\D", ""), key, "iban")))
    country = F.substring(value, 1, 2)
    return _let(moved, lambda a: F.concat(country, F.lpad((98 - _rest_of_97(F.concat(_plain_iban(a), country, F.lit("00")))).cast("string"), 2, "0"), a))


def _day(value: Column) -> Column:
    """Days since FIRST_DAY, or null for what is no date in range."""
    iso = F.when(value.rlike(r"^\d{4}-"), value).otherwise(F.concat_ws("-", F.substring(value, 7, 4), F.substring(value, 4, 2), F.substring(value, 1, 2)))
    days = F.datediff(iso.try_cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
    return F.when(days.between(0, YEARS * DAYS - 1), days)


def _late_day(value: Column) -> Column:
    """The number, among days after the twelfth since FIRST_DAY, of a date that only makes sense with its month first."""
    iso = F.concat_ws("-", F.substring(value, 7, 4), F.substring(value, 1, 2), F.substring(value, 4, 2))

    def count(day: Column) -> Column:
        return F.datediff(day, F.lit(FIRST_DAY).cast("date")) - 12 * ((F.year(day) - int(FIRST_DAY[:4])) * 12 + F.month(day))

    number = F.when(value.rlike(r"^\d\d[./]"), _let(iso.try_cast("date"), lambda d: F.when(F.day(d) > 12, count(d)))).cast("long")
    return _let(number, lambda n: F.when(n.between(0, YEARS * LATE_DAYS - 1), n))


def _month_first_date(value: Column, key: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")
    state = _let(_late_day(value), lambda d: F.struct(F.floor(d / LATE_DAYS).alias("a"), (d % LATE_DAYS).alias("b")))
    moved = _rounds(state, F.lit(YEARS).cast("long"), F.lit(LATE_DAYS).cast("long"), key, "late date")

    def find(number: Column) -> Column:
        near = F.floor(number * 12 / LATE_DAYS).cast("int")
        months = F.filter(F.sequence(near - 4, near + 4), lambda m: F.datediff(F.add_months(first, m), first) - 12 * m <= number)
        return _let(F.array_max(months), lambda m: F.date_add(first, (number + 12 * (m + 1)).cast("int")))

    day = _let(_let(moved, lambda p: p["a"] * LATE_DAYS + p["b"]), find)
    sign = F.substring(value, 3, 1)
    return _let(day, lambda d: F.concat(F.date_format(d, "MM"), sign, F.date_format(d, "dd"), sign, F.date_format(d, "yyyy")))


def _date(value: Column, key: str) -> Column:
    state = _let(_day(value), lambda d: F.struct(F.floor(d / DAYS).alias("a"), (d % DAYS).alias("b")))
    moved = _rounds(state, F.lit(YEARS).cast("long"), F.lit(DAYS).cast("long"), key, "date")
    day = _let(moved, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * DAYS + p["b"]).cast("int")))
    sign = F.substring(value, 3, 1)
    other = F.concat(F.date_format(day, "dd"), sign, F.date_format(day, "MM"), sign, F.date_format(day, "yyyy"))
    return F.when(value.rlike(r"^\d{4}-"), F.date_format(day, "yyyy-MM-dd")).otherwise(other)


def _email(value: Column, key: str) -> Column:
    """A name of letters for the address, at a domain reserved for examples."""
    digest = F.substring(F.sha2(F.concat_ws("|", F.lit(f"{key}|email"), F.lower(value)), 256), 1, 24)
    return F.concat(F.translate(digest, "0123456789", "ghijklmnop"), F.lit("@example.org"))


def classify(value: Column) -> Column:
    """The kind of a value (email, ip, date, late_date, social, phone, iban or card); null if it fails its check."""
    digits = F.regexp_replace(value, r"\D", "")
    octets = F.forall(F.split(value, r"\."), lambda p: p.cast("int") <= 255)
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(f"^(?:{IP})$"), F.when(octets, "ip"))
        .when(value.rlike(f"^(?:{DATE})$"), F.when(_day(value).isNotNull(), "date").when(_late_day(value).isNotNull(), "late_date"))
        .when(value.rlike(f"^{SOCIAL}$"), F.when(~value.rlike("^(000|666|9)|-00-|-0000$"), "social"))
        .when(value.rlike("^[A-Z]"), F.when(_rest_of_97(_plain_iban(F.concat(F.substring(value, F.lit(5), F.length(value)), F.substring(value, 1, 4)))) == 1, "iban"))
        .when(value.rlike(f"^(?:{PHONE})$"), "phone")
        .when(_luhn(digits, False) % 10 == 0, "card")
    )


def pseudonymise(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every whole text with personal data replaced, and what was replaced.

    Returns doc_id, text and found, an array of (kind, value, pseudonym) in the
    order of the text.  Values that fail validation (a card number's check digit,
    an address above 255, the 31st of February) stay as they are.  Dates with dots or
    slashes are read day first; kind ``late_date`` marks those that only make sense month
    first.  A null text stays null and has nothing found; repeated rows each give a row.
    """
    text = F.col("text")

    def replace(value: Column) -> Column:
        def by_kind(kind: Column) -> Column:
            makers = {
                "email": _email, "ip": _ip, "date": _date, "late_date": _month_first_date,
                "phone": _phone, "social": _social, "iban": _iban, "card": _card,
            }
            new = F.lit(None).cast("string")
            for name, make in makers.items():
                new = F.when(kind == name, make(value, key)).otherwise(new)
            return F.struct(kind.alias("kind"), value.alias("value"), F.coalesce(new, value).alias("pseudonym"))

        return _let(classify(value), by_kind)

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    matched = rows.withColumn("matches", F.regexp_extract_all("text", F.lit(FIND), F.lit(0)))
    changed = matched.withColumn("matches", F.transform("matches", replace))
    rest = F.split(text, FIND, -1)
    new = F.zip_with(rest, F.col("matches")["pseudonym"], lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    return changed.select(
        "doc_id",
        F.when(F.size("matches") > 0, F.array_join(new, "")).otherwise(text).alias("text"),
        F.coalesce(F.filter("matches", lambda m: m["kind"].isNotNull()), F.array().cast(FOUND)).alias("found"),
    )
