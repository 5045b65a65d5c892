r"""Personal data in texts: e-mail and IP addresses, card, phone, bank account
and social security numbers, and secrets such as access tokens.

Regular expressions propose spans.  Validators confirm them: address parts and
digit counts, the Luhn sum of card numbers, the mod-97 remainder of bank
accounts.  Each confirmed span has a score, raised by telling words nearby and
lowered by misleading ones.  Kinds with a validated form of their own stay
whatever their score; social security numbers and secrets, which have no checksum,
are kept only if their surroundings support them.

The patterns never look at a character run twice (possessive repeats, matches
begin where a run begins), so long runs of digits or letters cost linear time.
A bank account may be followed by words that look like more of it.  Its match
therefore takes only the first four characters and shows a bounded stretch from
there on, of which the validator picks the whole words that form the account.

Defined results: positions count code points, ends are exclusive; a null or
empty text has no spans; matches of one kind never overlap and a match that
fails its validator is dropped; repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm.columns import let
from cardmill.sources.tables import read_table

CONTEXT_CHARS = 40
BLOCK = 64


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn sum of a text of digits: from the right, every second digit doubled."""
    digit = lambda i: F.ascii(F.substring(digits, -i, 1)) - 48  # i-th from the right
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda a, i: a + F.when(i % 2 == 0, doubled(digit(i))).otherwise(digit(i)),
    )
    return total % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Remainder 1 of the account number read as digits, letters as 10 to 35,
    its first four characters moved to the end."""
    moved = F.concat(F.substring(account, 5, 100), F.substring(account, 1, 4))
    code = lambda c: F.ascii(c)
    rest = F.aggregate(
        F.sequence(F.lit(1), F.length(account)),
        F.lit(0),
        lambda a, i: let(
            code(F.substring(moved, i, F.lit(1))),
            lambda c: F.when(c >= 65, (a * 100 + c - 55) % 97).otherwise((a * 10 + c - 48) % 97),
        ),
    )
    return rest == 1


def _card(value: Column) -> Column:
    return let(_digits(value), lambda d: F.when(F.length(d).between(12, 19), passes_luhn(d)).otherwise(False))


#: Characters of a bank account number by country.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST",
        26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}


def _account(stretch: Column) -> Column:
    """The account number at the start of ``stretch``, or an empty text: as many
    whole words as its country prescribes, or the most that pass for a country
    that is not listed."""
    lengths = F.create_map(*(F.lit(x) for pair in ACCOUNT_LENGTHS.items() for x in pair))
    prescribed = F.try_element_at(lengths, F.left(stretch, F.lit(2)))
    words = F.split(stretch, " ")
    begins = F.transform(
        F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " ")
    )
    fits = lambda a: a.rlike("^[A-Z0-9]{15,34}$") & (F.length(a) == F.coalesce(prescribed, F.length(a)))
    whole = F.filter(
        begins, lambda b: let(F.regexp_replace(b, " ", ""), lambda a: F.when(fits(a), passes_mod97(a)).otherwise(False))
    )
    return let(whole, lambda w: F.coalesce(F.get(w, F.size(w) - 1), F.lit("")))


@dataclass(frozen=True)
class Kind:
    """A kind of span: ``hint`` must occur in a text for ``pattern`` to match.
    With ``takes``, a match takes so many characters only, its first group shows
    what may belong to the span and ``cut`` gives the part that does."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    near: str
    always: bool = True
    takes: int = 0
    cut: Callable[[Column], Column] | None = None


IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: In the order in which spans with the same start are listed.
KINDS = [
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True),
        0.9,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        ".",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda v: v.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
        0.6,
        r"\bip\b|address|host|server|login",
    ),
    Kind("card", "", r"[0-9](?:[ -]?[0-9])++", _card, 0.8, "card|visa|master|amex|payment|credit|debit"),
    Kind(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: F.length(_digits(v)).between(9, 15),
        0.7,
        "phone|call|tel|mobile|fax",
    ),
    Kind(
        "iban",
        "",
        r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+[A-Za-z0-9]?))[A-Z0-9]{4}",
        lambda v: v != "",
        0.9,
        "iban|account|bank|transfer",
        takes=4,
        cut=_account,
    ),
    Kind(
        "ssn",
        "-",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda v: F.lit(True),
        0.4,
        r"\bssn\b|social|security",
        always=False,
    ),
    Kind(
        "secret",
        "",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        lambda v: v.rlike("[0-9][^0-9]*+[0-9][^0-9]*+[0-9]") & v.rlike("[A-Za-z]"),
        0.4,
        r"token|secret|passw|credential|bearer|api.?key|access.?key|private.?key",
        always=False,
    ),
]
MISLEADING = r"\b(?:version|isbn|order|invoice|serial|part)\b"
MIN_SCORE = 0.6


SPANS = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


def _running_total(numbers: Column) -> Column:
    """For each number the sum of those before it, in blocks so that the work
    does not grow with the square of their count."""

    def plain(values: Column) -> Column:
        grow = lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x))
        return F.aggregate(values, F.array(F.lit(0)), grow)

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(numbers, b * BLOCK + 1, F.lit(BLOCK)),
    )
    total = lambda b: F.aggregate(b, F.lit(0), lambda a, x: a + x)
    within = lambda b, base: F.transform(F.slice(plain(b), F.lit(1), F.size(b)), lambda x: x + base)
    joined = lambda s: F.flatten(F.transform(s["blocks"], lambda b, i: within(b, F.get(s["base"], i))))
    return let(
        blocks, lambda b: let(F.struct(b.alias("blocks"), plain(F.transform(b, total)).alias("base")), joined)
    )


def _apart(spans: Column) -> Column:
    """The spans without those that begin inside an earlier one that stays."""
    inside = F.filter(spans, lambda s, i: (i > 0) & (s["start"] < F.get(spans, i - 1)["end"]))
    free = lambda kept, s: (F.size(kept) == 0) | (F.get(kept, F.size(kept) - 1)["end"] <= s["start"])
    add = lambda kept, s: F.when(free(kept, s), F.concat(kept, F.array(s))).otherwise(kept)
    return F.when(F.size(inside) == 0, spans).otherwise(F.aggregate(spans, F.array().cast(SPANS), add))


def _spans(kind: Kind, rank: int, found: Column, between: Column) -> Column:
    """Confirmed spans from the matches and the pieces of text around them."""
    at = F.sequence(F.lit(0), F.size(found) - 1)
    taken = lambda value: F.lit(kind.takes) if kind.takes else F.length(value)
    lengths = F.transform(at, lambda i: taken(F.get(found, i)) + F.length(F.get(between, i)))

    def span(before: Column, i: Column) -> Column:
        start = before + F.length(F.get(between, i))
        if kind.takes:  # the rest of the value lies in the piece after the match
            rest = lambda v: F.substring(F.get(between, i + 1), F.length(v) - kind.takes + 1, F.lit(CONTEXT_CHARS))
            return let(kind.cut(F.get(found, i)), lambda v: judged(v, start, i, rest(v)))
        return judged(F.get(found, i), start, i, F.left(F.get(between, i + 1), F.lit(CONTEXT_CHARS)))

    def judged(value: Column, start: Column, i: Column, after: Column) -> Column:
        near = F.lower(F.concat_ws(" ", F.right(F.get(between, i), F.lit(CONTEXT_CHARS)), after))
        score = (
            F.lit(kind.score)
            + F.when(near.rlike(kind.near), 0.2).otherwise(0.0)
            - F.when(near.rlike(MISLEADING), 0.2).otherwise(0.0)
        )
        return F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"),
            (start + F.length(value)).alias("end"),
            F.when(kind.valid(value), F.round(score, 2)).otherwise(F.lit(-1.0)).alias("score"),
        )

    least = 0.0 if kind.always else MIN_SCORE
    spans = let(lengths, lambda n: F.transform(_running_total(n), span))
    kept = F.filter(spans, lambda s: s["score"] >= least)
    return let(kept.cast(SPANS), _apart) if kind.takes else kept


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (start, rank, kind, end, score), sorted by start and kind."""
    none = F.array().cast("array<string>")
    text = F.col("_t")
    out = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_t"))
    found = {
        f"_m{i}": F.when(text.contains(k.hint), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(int(k.takes > 0)))).otherwise(none)
        for i, k in enumerate(KINDS)
    }
    out = out.withColumns(found)
    between = {f"_b{i}": F.when(F.size(f"_m{i}") > 0, F.split(text, k.pattern, -1)) for i, k in enumerate(KINDS)}
    out = out.withColumns(between).drop("_t")
    spans = [
        F.when(F.size(f"_m{i}") > 0, _spans(k, i, F.col(f"_m{i}"), F.col(f"_b{i}"))).otherwise(F.array()).cast(SPANS)
        for i, k in enumerate(KINDS)
    ]
    return out.select("doc_id", F.sort_array(F.concat(*spans)).alias("spans"))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the number of spans of the four basic kinds, a digest of them, the
    list of all spans, as ``kind:start:end``, and their number."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda i: F.size(F.filter("spans", lambda s: s["rank"] == i)).cast("long").alias(f"n_{KINDS[i].name}")
    base = F.filter("spans", lambda s: s["rank"] < 4)
    return found.select(
        "doc_id",
        *map(count, range(4)),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )
