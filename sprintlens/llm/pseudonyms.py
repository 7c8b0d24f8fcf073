"""Format-preserving pseudonyms for personal data.

Card numbers, telephone and social security numbers, network addresses, e-mail
addresses and dates are found, validated, and replaced by others of the same
format.  A keyed Feistel network permutes the values of each kind: equal values
get equal pseudonyms in every document, different values different ones, and
only the key leads back.  Pseudonyms are valid too: a card number keeps a right
check digit and a date stays a date.

Not covered are telephone numbers in other groups than 3-3-4 digits, such as +44 20
7946 0958, and IPv6 addresses: they stay in the text.

All of it is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
START = r"(?<![\p{L}\p{N}_.+@-])"
END = r"(?![\p{L}\p{N}_@]|[.-]\p{N})"
KINDS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)",
    "date": r"(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})",
    "ssn": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "card": r"\d(?:[ -]?\d){12,18}",
    "phone": r"(?:\+?\d{1,3}[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
}
# A date keeps the first of these forms that makes it a day.
DATE_FORMATS = (
    (r"^\d{4}-", "yyyy-MM-dd"),
    (r"^\d{4}/", "yyyy/MM/dd"),
    (r"^\d\d/", "dd/MM/yyyy"),
    (r"^\d\d/", "MM/dd/yyyy"),
    (r"^\d\d\.", "dd.MM.yyyy"),
)
# An invalid social security number is moved on; one in nine is, so this suffices.
MOST_MOVES = 40
# First day of a span of 65,536 days, which ends in 2099.
FIRST_DAY = "1920-01-01"
# Card numbers may stand in a row with other numbers.  Grouped ones are looked for
# there in the usual groups and with an issuer's first digits, or else tables of
# years would be full of them.  In any other groups, a card number stands alone.
CARD_START = rf"(?:{START}|(?<=\p{{N}}-))"
CARD_END = r"(?![\p{L}\p{N}_@]|\.\p{N})"
ISSUER = r"(?=[3-6]|2[2-7]|9792)"
CARD_GROUPS = (
    r"\d{13,19}",
    ISSUER + r"\d{4}([ -])\d{4}\2\d{4}\2\d{4}",
    ISSUER + r"\d{4}([ -])\d{4}\2\d{4}\2\d{4}\2\d{1,3}",
    ISSUER + r"\d{4}([ -])\d{6}\2\d{4,5}",
)
CARD_ALONE = rf"(?<!\d[ -]){KINDS['card']}(?![ -]?\d)"
# All kinds, with CARDS in place of a text's card numbers.  A date may be followed
# by a time, and a telephone number doesn't reach into a card number.
CARDS = "<cards>"
ANY = "|".join(
    (
        f"{START}(?:{KINDS['email']}|{KINDS['ip']}){END}",
        rf"{START}{KINDS['date']}(?:(?=[Tt]\d\d)|{END})",
        f"{START}{KINDS['ssn']}{END}",
        f"{CARD_START}(?:{CARDS}){CARD_END}",
        START + KINDS["phone"].removesuffix(r"\d{4}") + rf"(?!(?:{CARDS}){CARD_END})\d{{4}}{END}",
    )
)
NOTHING = "(?!)"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def permuted(symbols: Column, radices: Column, key: Column) -> Column:
    """A keyed permutation of arrays of numbers, each below its radix.

    The array's halves are moved in turn, each by a digest of the other.
    """

    def turn(state: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, step, F.array_join(state["b"], ",")), 256)

        def moved(hexadecimal: Column) -> Column:
            def by(symbol: Column, i: Column) -> Column:
                move = F.conv(F.substr(hexadecimal, F.pmod(i * 4, F.lit(60)) + 1, F.lit(4)), 16, 10).cast("int")
                return F.pmod(symbol + move, F.get(state["ra"], i))

            return F.transform(state["a"], by)

        return F.struct(
            state["b"].alias("a"), _bound(digest, moved).alias("b"), state["rb"].alias("ra"), state["ra"].alias("rb")
        )

    half = F.floor(F.size(symbols) / 2).cast("int")
    rest = F.size(symbols) - half
    start = F.struct(
        F.slice(symbols, F.lit(1), half).alias("a"),
        F.slice(symbols, half + 1, rest).alias("b"),
        F.slice(radices, F.lit(1), half).alias("ra"),
        F.slice(radices, half + 1, rest).alias("rb"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda end: F.concat(end["a"], end["b"])
    )


def _characters(text: Column, key: Column) -> Column:
    """``text`` with its digits and small letters permuted among their like."""
    chars = F.split(text, "")
    radix = F.transform(chars, lambda c: F.when(c.rlike("[0-9]"), 10).when(c.rlike("[a-z]"), 26).otherwise(1))
    number = F.transform(
        chars, lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).when(c.rlike("[a-z]"), F.ascii(c) - 97).otherwise(0)
    )
    back = F.zip_with(
        F.arrays_zip(chars.alias("c"), radix.alias("r")),
        permuted(number, radix, key),
        lambda was, n: F.when(was["r"] == 10, n.cast("string"))
        .when(was["r"] == 26, F.substr(F.lit(LETTERS), n + 1, F.lit(1)))
        .otherwise(was["c"]),
    )
    return F.array_join(back, "")


def _refilled(shape: Column, digits: Column) -> Column:
    """``digits`` in the places of the digits of ``shape``."""

    def put(state: Column, char: Column) -> Column:
        digit = char.rlike("[0-9]")
        return F.struct(
            F.concat(state["text"], F.when(digit, F.substr(digits, state["at"], F.lit(1))).otherwise(char)).alias("text"),
            (state["at"] + digit.cast("int")).alias("at"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return F.aggregate(F.split(shape, ""), start, put, lambda end: end["text"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_card(value: Column) -> Column:
    return F.call_function("luhn_check", _digits(value))


def card_numbers(text: Column) -> Column:
    """The card numbers in ``text``, those in usual groups first."""

    def valid(groups: str) -> Column:
        # A look ahead also finds those that begin within another candidate.
        found = F.regexp_extract_all(text, F.lit(f"{CARD_START}(?=({groups}){CARD_END})"), F.lit(1))
        return F.filter(found, _valid_card)

    def with_others(usual: Column) -> Column:
        others = F.filter(valid(CARD_ALONE), lambda c: ~F.exists(usual, lambda u: F.contains(c, u)))
        return F.array_distinct(F.concat(usual, others))

    return _bound(F.concat(*(valid(groups) for groups in CARD_GROUPS)), with_others)


def _card(value: Column, key: Column) -> Column:
    def checked(body: Column) -> Column:
        return F.concat(body, F.filter(F.split(F.lit("0123456789"), ""), lambda d: F.call_function("luhn_check", F.concat(body, d)))[0])

    digits = _digits(value)
    body = _characters(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    return _refilled(value, _bound(body, checked))


def _phone(value: Column, key: Column) -> Column:
    """The last ten digits move; a country code before them stays."""
    digits = _digits(value)
    moved = _characters(F.right(digits, F.lit(10)), key)
    return _refilled(value, F.concat(F.substr(digits, F.lit(1), F.greatest(F.length(digits) - 10, F.lit(0))), moved))


def _address(value: Column, key: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    return F.array_join(permuted(octets, F.array_repeat(F.lit(256), 4), key), ".")


def _email(value: Column, key: Column) -> Column:
    """The name before the @ moves.  Case makes no difference to an address."""
    parts = F.split(F.lower(value), "@")
    return F.concat(_characters(parts[0], F.concat(key, parts[1])), F.lit("@"), parts[1])


def _other_day(day: Column, form: str, key: Column) -> Column:
    """Seen as two bytes, the days of a span are permuted like an address."""
    first = F.lit(FIRST_DAY).cast("date")
    n = F.date_diff(day, first)
    place = F.pmod(n, F.lit(65536))
    moved = permuted(F.array(F.shiftright(place, 8), F.pmod(n, F.lit(256))), F.array_repeat(F.lit(256), 2), key)
    return F.date_format(_bound(moved, lambda m: F.date_add(first, n - place + m[0] * 256 + m[1])), form)


def _day_in(value: Column, shape: str, form: str) -> Column:
    return F.when(value.rlike(shape), F.try_to_timestamp(value, F.lit(form)).cast("date"))


def _day(value: Column) -> Column:
    """The day that ``value`` names, or NULL if there is no such day."""
    return F.coalesce(*(_day_in(value, *how) for how in DATE_FORMATS))


def _date(value: Column, key: Column) -> Column:
    """Another day of the same 65,536, in the same format."""
    return F.coalesce(*(_other_day(_day_in(value, *how), how[1], key) for how in DATE_FORMATS))


def _ssn(value: Column, key: Column) -> Column:
    """Moved until it is valid, which keeps different numbers apart."""
    valid = f"^{KINDS['ssn']}$"
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MOST_MOVES)),
        _phone(value, key),
        lambda moved, _: F.when(moved.rlike(valid), moved).otherwise(_phone(moved, key)),
    )


def kind_of(value: Column) -> Column:
    """Which kind of personal data a match is; NULL if it isn't valid."""
    kind = F.when(value.contains("@"), "email")
    for name in ("ip", "ssn", "phone"):
        kind = kind.when(value.rlike(f"^{KINDS[name]}$"), name)
    kind = kind.when(_day(value).isNotNull(), "date")
    return kind.when(_valid_card(value), "card")


def pseudonym(value: Column, key: str) -> Column:
    """Another value of the same kind and format; invalid ones stay."""
    makers = {"email": _email, "ip": _address, "date": _date, "phone": _phone, "card": _card, "ssn": _ssn}

    def made(kind: Column) -> Column:
        return F.coalesce(
            *(F.when(kind == name, make(value, F.lit(f"{key}|{name}"))) for name, make in makers.items()), value
        )

    return _bound(kind_of(value), made)


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """One row per document: ``doc_id``, its ``text`` with pseudonyms in place of
    personal data, and how many values of each kind were replaced.

    Keep ``key`` secret and the same for all tables that should stay linked.  A
    NULL text stays NULL with zero values.  Other columns are ignored; repeated
    rows and NULL ids are treated row by row.
    """
    cards = F.when(F.col("text").rlike(KINDS["card"]), F.array_join(card_numbers(F.col("text")), "|"))
    cards = F.coalesce(F.nullif(cards, F.lit("")), F.lit(NOTHING))
    known = documents.select("doc_id", "text", F.replace(F.lit(ANY), F.lit(CARDS), cards).alias("any"))
    some = F.coalesce(F.col("text").rlike("[0-9@]") & F.rlike("text", F.col("any")), F.lit(False))
    found = known.select("doc_id", "text", "any", F.when(some, F.regexp_extract_all("text", F.col("any"), F.lit(0))).alias("found"))
    between = F.split("text", F.col("any"), -1)
    # One more gap than values: the last gap is followed by nothing.
    joined = F.zip_with(between, F.transform("found", lambda v: pseudonym(v, key)), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    kinds = F.transform("found", kind_of)
    counted = found.select(
        "doc_id",
        F.when(F.col("found").isNull(), F.col("text")).otherwise(F.array_join(joined, "")).alias("text"),
        kinds.alias("kinds"),
    )
    return counted.select(
        "doc_id",
        "text",
        *(
            F.coalesce(F.size("kinds") - F.size(F.array_remove("kinds", name)), F.lit(0)).cast("long").alias(f"n_{name}")
            for name in KINDS
        ),
    )
