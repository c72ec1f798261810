"""Personal data in texts: patterns propose spans, checksums and nearby words decide.

Everything is a column expression, so a text is read where it lies and only its
findings leave the scan.  Patterns use possessive repeats and start only where a
run of their characters starts; their time therefore grows with the text alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.sources.tables import table_path

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Spans are kept from this score on.
ENOUGH = 0.5
#: Countries by the length of their international account numbers, as registered for ISO 13616.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                    for length, countries in ACCOUNT_LENGTHS.items())


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others."""
    def weighted(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substring(digits, F.length(digits) - i, F.lit(1))) - 48
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), weighted) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international account number, written without spaces, leaves 1 modulo 97."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def rest(total: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 65, total * 10 + code - 48).otherwise(total * 100 + code - 55) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), rest) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``score`` is what a confirmed match counts by itself; a word of ``context``
    in the 40 characters before it adds 0.4.
    """

    name: str
    pattern: str
    hint: str
    confirmed: Callable[[Column], Column]
    score: float = 1.0
    context: str = "(?!)"


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda match: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]",
         lambda match: match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]{2}|[0-9][ -][0-9]",
         lambda match: F.length(_digits(match)).between(14, 19) & passes_luhn(_digits(match))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]",
         lambda match: F.length(_digits(match)).between(10, 15)),
)
_SECRET_WORDS = "token|secret|password|passwd|api[ _-]?key|access[ _-]?key|bearer|credentials"
#: Less certain kinds, reported where they overlap none of the others.
MORE_KINDS = (
    Kind("iban", f"(?<![A-Z0-9])(?:{_ACCOUNT})(?![A-Z0-9])", "[A-Z]{2}[0-9]{2}",
         lambda match: passes_mod97(F.replace(match, F.lit(" "), F.lit("")))),
    Kind("local_phone", r"(?<![0-9A-Za-z+.,-])\(?[0-9]{2,5}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{2,5}(?![0-9A-Za-z])",
         "[0-9]{3}", lambda match: F.length(_digits(match)).between(7, 12), score=0.2,
         context=r"(?i)\b(?:phone|call|tel|telefon|téléphone|teléfono|mobile|fax)\b"),
    Kind("secret", r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+", f"(?i){_SECRET_WORDS}",
         lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"), score=0.2, context=f"(?i)(?<![a-z])(?:{_SECRET_WORDS})(?![a-z])"),
)


def _find(text: Column, kind: Kind, place: int) -> Column:
    """The kind's matches in a text as structs, first to last."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("match"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        before = F.substring(F.concat(state["before"], piece["gap"]), -40, 40)
        near = before.rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, 0.4).otherwise(0.0)
        found = F.array(F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"),
                                 F.lit(kind.name).alias("kind"), score.alias("score")))
        counts = piece["match"].isNotNull() & kind.confirmed(piece["match"]) & (score >= ENOUGH)
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["found"], found)).otherwise(state["found"]).alias("found"),
                        F.substring(F.concat(before, F.coalesce(piece["match"], F.lit(""))), -40, 40).alias("before"))

    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,score:double>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"), F.lit("").alias("before"))
    found = F.aggregate(pieces, start, add, lambda state: state["found"])
    return F.when(text.rlike(kind.hint), found).otherwise(none)


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every text: ``doc_id``, ``spans`` and ``more_spans`` for each row.

    ``spans`` holds mail addresses, IP addresses, payment cards and international
    phone numbers; ``more_spans`` holds account numbers, and local phone numbers
    and secrets such as access tokens that a nearby word announces.  Both list start, end (exclusive, in characters),
    kind and score by start.  A null text is empty.
    """
    text = F.coalesce(documents[text_column].cast("string"), F.lit(""))
    found = documents.select(documents[id_column].alias("doc_id"),
                             *(_find(text, kind, i).alias(kind.name) for i, kind in enumerate(KINDS + MORE_KINDS)))
    sure, more = (F.array_sort(reduce(F.concat, (F.col(kind.name) for kind in kinds))) for kinds in (KINDS, MORE_KINDS))
    clear = F.filter("more", lambda own: ~F.exists("spans", lambda other: (other["start"] < own["end"]) & (own["start"] < other["end"])))
    return (found.select("doc_id", sure.alias("spans"), more.alias("more"))
            .select("doc_id", "spans", F.when(F.size("more") > 0, clear).otherwise(F.col("more")).alias("more_spans")))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and the SHA-256 of the certain ones."""
    found = find_personal_data(spark.read.parquet(table_path(source_dir, "documents")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *(count(kind.name) for kind in KINDS), F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("spans", "more_spans"))).alias("spans"))
