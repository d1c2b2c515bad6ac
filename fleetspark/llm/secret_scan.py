"""Scanning texts for secrets: known shapes and high-entropy strings.

Known shapes are assignments to secret-like names, access keys and long hex
strings.  Beside them, every unbroken string of 16 characters and more that
mixes letters and digits is a candidate.  A window slides over it, one per
character class; the counts of the characters inside are updated as one enters
and one leaves, and with them the window's Shannon entropy.  A string whose
highest entropy passes the class's threshold is reported, unless the allow-list
knows it.  Strings too short for the window have a shorter one with a lower
threshold, which some long identifiers pass too.  All spans count code points,
end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.tables import documents


@dataclass(frozen=True)
class Shape:
    """A kind of secret: its pattern, and the least length of one of the pattern's groups."""

    kind: str
    pattern: str
    group: int
    least: int


SHAPES = (
    Shape("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Shape("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Shape("hex", r"[0-9a-f]{32,}", 0, 32),
)


@dataclass(frozen=True)
class CharClass:
    """Strings of one alphabet and the entropy, in bits, from which a window and a short window count as random."""

    kind: str
    pattern: str
    alphabet: str
    entropy: float
    short_entropy: float


DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW, SHORT_WINDOW = 24, 16
# A key of one case can follow a name and a separator, as in key-...; mixed keys have separators of their own.
EDGE, END = "(?<![A-Za-z0-9])", "(?![A-Za-z0-9])"
# About one random string in a hundred is below the short thresholds.
CLASSES = (
    # Lower-case hex strings of 32 characters and more, and access keys, are known shapes.
    CharClass("entropy_hex", EDGE + "(?:(?=[0-9]*[A-F])(?=[A-F]*[0-9])[0-9A-F]{16,}|(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{16,31})" + END,
              DIGITS + "ABCDEFabcdef", 3.0, 2.65),
    CharClass("entropy_lower", EDGE + "(?=[0-9a-f]*[g-z])(?=[a-z]*[0-9])[a-z0-9]{16,}" + END, DIGITS + LOWER, 3.7, 3.1),
    CharClass("entropy_upper", EDGE + "(?!AKIA[A-Z0-9]{12})(?=[0-9A-F]*[G-Z])(?=[A-Z]*[0-9])[A-Z0-9]{16,}" + END,
              DIGITS + UPPER, 3.5, 3.05),
    CharClass("entropy_mixed", "(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])"
              "[A-Za-z0-9+/_-]{16,}", DIGITS + LOWER + UPPER + "+/_-", 3.9, 3.3),
)
# Words that mark the whole string as a published placeholder, wherever they stand in it.
ALLOWED = (r"(?i)example", r"(?i)sample", r"(?i)placeholder", r"(?i)changeme")
# Regular stretches are no part of a secret, but what stands before or after them can be one.
REGULAR = r"([A-Za-z0-9])\1{7,}|0123456789|(?i:abcdefghijk?l?m?n?o?p?q?r?s?t?u?v?w?x?y?z?)"

SPANS = "array<struct<start:int,rank:int,kind:string,stop:int,value:string>>"

SECRET_COUNTS_SQL = r"""
SELECT doc_id,
  len(list_filter(regexp_extract_all(coalesce(text, ''), '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2), x -> length(x) >= 8)) AS n_assign,
  len(regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]{12,}')) AS n_access,
  len(regexp_extract_all(coalesce(text, ''), '[0-9a-f]{32,}')) AS n_hex
FROM documents
"""


def found_spans(text: Column, kind: str, rank: int, pattern: str, keep) -> Column:
    """Leftmost non-overlapping matches with their places, as far as ``keep`` holds for a match.

    The texts between the matches and the matches themselves alternate, so
    their summed lengths place every match.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches,
                       lambda gap, match: F.struct(F.length(gap).alias("skip"), match.alias("value")))

    def place(at: Column, pair: Column) -> Column:
        start = at["stop"] + pair["skip"]
        stop = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        stop.alias("stop"), pair["value"].alias("value"))
        return F.struct(stop.alias("stop"), F.concat(at["spans"], F.array(span)).cast(SPANS).alias("spans"))

    nothing = F.array().cast(SPANS)
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("stop"), nothing.alias("spans")), place,
                         lambda end: end["spans"])
    # Most texts have no match, and the test alone is much cheaper than the pieces.
    return F.when(text.rlike(pattern), F.filter(placed, lambda span: keep(span["value"]))).otherwise(nothing)


def highest_window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` neighbouring characters.

    The running state holds how often each character of the alphabet is in the
    window and the sum of n * log2(n) over them; a window's entropy is
    log2(window) less that sum divided by the window.  A step changes the
    counts of one character that enters and one that leaves.
    """
    term = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 2)])
    letter = lambda at: F.position(F.substring(value, at, F.lit(1)), F.lit(alphabet))

    def slide(state: Column, at: Column) -> Column:
        enters = letter(at)
        leaves = F.when(at > window, letter(at - window)).otherwise(0)
        more, less = F.get(state["counts"], enters - 1), F.get(state["counts"], leaves - 1)
        change = F.when(enters == leaves, 0.0).otherwise(
            F.get(term, more + 1) - F.get(term, more)
            + F.when(leaves > 0, F.get(term, less - 1) - F.get(term, less)).otherwise(0.0))
        sum_now = state["sum"] + change
        counts = F.transform(state["counts"], lambda n, k: n + (k + 1 == enters).cast("int") - (k + 1 == leaves).cast("int"))
        return F.struct(counts.alias("counts"), sum_now.alias("sum"), F.when(
            at >= window, F.greatest(state["most"], log2(window) - sum_now / window)).otherwise(0.0).alias("most"))

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(0.0).alias("most"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, slide, lambda end: end["most"])


def secret_spans(text: Column, window: int = WINDOW, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """All spans found in ``text``, by start and then by kind; a null text has none.

    Each has start, rank (the kind's place in the order of kinds), kind, stop
    and value.  The allow-list holds for the entropy kinds only.  Texts may be
    of any length; they are scanned whole.
    """
    text = F.coalesce(text, F.lit(""))

    def long_enough(shape: Shape):
        if shape.group == 0:
            return lambda value: F.length(value) >= shape.least
        return lambda value: F.length(F.regexp_extract(value, shape.pattern, shape.group)) >= shape.least

    def random(chars: CharClass):
        known = "|".join(f"(?:{x})" for x in allowed)

        def passes(part: Column) -> Column:
            most = lambda size: highest_window_entropy(part, chars.alphabet, size)
            return F.when(F.length(part) >= window, most(window) >= chars.entropy) \
                .when(F.length(part) >= SHORT_WINDOW, most(SHORT_WINDOW) >= chars.short_entropy).otherwise(False)

        return lambda value: ~value.rlike(known) & F.exists(F.split(value, REGULAR, -1), passes)

    kinds = [(x, long_enough(x)) for x in SHAPES] + [(x, random(x)) for x in CLASSES]
    return F.sort_array(F.concat(*[found_spans(text, x.kind, k, x.pattern, keep) for k, (x, keep) in enumerate(kinds)]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``, replacing one of that name: see secret_spans."""
    return docs.withColumn("secrets", secret_spans(F.col("text")))


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document.

    One row per document: how many assignments, access keys and long hex
    strings it holds, a digest of their places, and the places of all spans,
    entropy kinds included, as kind:start:end.
    """
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["rank"] < len(SHAPES))
    return scan_secrets(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", *[count(x.kind) for x in SHAPES], F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
