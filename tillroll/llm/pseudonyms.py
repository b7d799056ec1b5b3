"""Replace personal numbers and dates by pseudonyms of the same format.

A keyed Feistel network permutes the values of each format among themselves:
a card number becomes another valid card number, a date another date of the
same century, and so on.  Equal values get equal pseudonyms in every
document, different values different ones, and who holds the key can undo
the replacement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spans import with_value

ROUNDS = 8
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
DATE = r"(?<!\d)(?:19|20)\d\d(?<mark>[-/.])(?:0[1-9]|1[0-2])\k<mark>(?:0[1-9]|[12]\d|3[01])(?!\d)"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
CARD = (r"(?<!\d)(?:\d{13,19}|\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{4}|"
        r"\d{4}(?<space>[ -])\d{6}\k<space>\d{5})(?!\d)")
KINDS = {"email": EMAIL, "address": ADDRESS, "date": DATE, "phone": PHONE, "card": CARD}
ANY = "|".join(KINDS.values())
# First day and factors of the number of days of each century that dates are permuted in.
CENTURIES = {"19": ("1900-01-01", 92, 397), "20": ("2000-01-01", 75, 487)}


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, tweak: str) -> Column:
    """Permute the pairs (left, right) with left < left_size and right < right_size.

    In each round a keyed hash of one half is added to the other half, modulo
    that half's size, which a subtraction would undo.  Returns a struct
    ``l``, ``r`` of longs.
    """
    def pad(no: Column, side: str, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), left_size, right_size, no, F.lit(side), half), 256)
        return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")

    def turn(state: Column, no: Column) -> Column:
        left_new = F.pmod(state["l"] + pad(no, "l", state["r"]), left_size)
        return with_value(left_new, lambda x: F.struct(
            x.alias("l"), F.pmod(state["r"] + pad(no, "r", x), right_size).alias("r")))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_digits(digits: Column, key: str, tweak: str) -> Column:
    """Another string of as many digits; for up to 36 digits."""
    cut = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - cut

    def size(n: Column) -> Column:
        return F.rpad(F.lit("1"), n + 1, "0").cast("long")

    new = permute(F.coalesce(F.substring(digits, F.lit(1), cut).cast("long"), F.lit(0)),
                  F.substring(digits, cut + 1, rest).cast("long"), size(cut), size(rest), key, tweak)
    return with_value(new, lambda x: F.concat(F.when(cut > 0, F.lpad(x["l"].cast("string"), cut, "0")).otherwise(""),
                                              F.lpad(x["r"].cast("string"), rest, "0")))


def luhn_sum(digits: Column) -> Column:
    """Check sum of a card number: the sum of its digits, every second one from the right doubled."""
    one_by_one = F.transform(F.split(F.reverse(digits), ""), lambda c: F.coalesce(c.try_cast("int"), F.lit(0)))
    parts = F.transform(one_by_one, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(parts, F.lit(0), lambda a, b: a + b)


def with_digits(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    gaps = F.split(shape, "[0-9]", -1)
    return F.array_join(F.zip_with(gaps, F.split(digits, ""), lambda g, d: F.concat(g, F.coalesce(d, F.lit("")))), "")


def _card(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, "[ -]", "")
    body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    full = with_value(body, lambda b: F.concat(b, F.pmod(F.lit(10) - luhn_sum(F.concat(b, F.lit("0"))), F.lit(10))
                                               .cast("string")))
    return F.when(luhn_sum(digits) % 10 == 0, with_digits(found, full)).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    lead = F.when(found.startswith("+"), 1).otherwise(0)
    rest = F.substring(digits, lead + 1, F.length(digits) - lead)
    return with_digits(found, F.concat(F.substring(digits, F.lit(1), lead), permute_digits(rest, key, "phone")))


def _address(found: Column, key: str) -> Column:
    part = F.split(found, r"\.")
    size = F.lit(1 << 16)

    def half(i: int) -> Column:
        return part[i].cast("int") * 256 + part[i + 1].cast("int")
    return with_value(permute(half(0), half(2), size, size, key, "address"), lambda x: F.concat_ws(
        ".", F.floor(x["l"] / 256), x["l"] % 256, F.floor(x["r"] / 256), x["r"] % 256))


def _date(found: Column, key: str) -> Column:
    mark = F.substring(found, 5, 1)
    day = F.translate(found, "/.", "--").try_cast("date")
    out = found
    for century, (first, a, b) in CENTURIES.items():
        start = F.lit(first).cast("date")
        offset = F.date_diff(day, start)
        new = permute(F.floor(offset / b), offset % b, F.lit(a), F.lit(b), key, "date")
        text = with_value(new, lambda x: F.date_add(start, (x["l"] * b + x["r"]).cast("int")).cast("string"))
        out = F.when(day.isNotNull() & found.startswith(century), F.replace(text, F.lit("-"), mark)).otherwise(out)
    return out


def _email(found: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(found)), 256)
    return F.concat(F.lit("u"), F.substring(digest, 1, 16), F.lit("@"), F.lit("mail.invalid"))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in every text.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``text`` and the number of replaced values, ``n_replaced``.
    Cards must pass their check sum, network addresses and dates must exist;
    other digits stay as they are.  E-mail addresses are no numbers: they
    become a keyed hash at a domain that cannot exist.  A null text stays
    null with 0 replaced, an empty text stays empty.
    """
    rewrite = {"email": _email, "address": _address, "date": _date, "phone": _phone, "card": _card}

    def one(found: Column) -> Column:
        out = found
        for kind in reversed(list(KINDS)):
            out = F.when(found.rlike(f"^(?:{KINDS[kind]})$"), rewrite[kind](found, key)).otherwise(out)
        return out

    text = F.col("text")
    parts = F.struct(F.split(text, ANY, -1).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("old"))
    new = with_value(parts, lambda p: F.struct(p["gaps"].alias("gaps"), p["old"].alias("old"),
                                               F.transform(p["old"], one).alias("new")))
    return docs.select("doc_id", with_value(new, lambda p: F.struct(
        F.array_join(F.zip_with(p["gaps"], p["new"], lambda g, n: F.concat(g, F.coalesce(n, F.lit("")))), "").alias("text"),
        F.size(F.filter(F.arrays_zip(p["old"], p["new"]), lambda x: x["old"] != x["new"])).alias("n"),
    )).alias("done")).select("doc_id", "done.text", F.greatest(F.coalesce("done.n", F.lit(0)), F.lit(0))
                             .cast("long").alias("n_replaced"))
