"""Find credentials in texts: known formats, and strings that look random.

Everything is a SQL expression on the text column, so a scan runs in one pass
without Python or a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baobab.llm.common import text_or_empty

ASSIGNMENT = "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS_KEY = "AKIA[A-Z0-9]{16,}+"
HEX = "[0-9a-f]{24,}+"

# Strings of 20 or more key characters are examined for randomness.
_KEY = "[A-Za-z0-9+/_=-]"
CANDIDATE = f"(?<!{_KEY}){_KEY}{{20,}}+"
WINDOW = 20
# Longer strings are examined in pieces of about this length.
PIECE = 240
# Bits a character that 99.8 % of random windows reach, by the characters a string is made of; first match counts.
CLASS_BITS = (
    ("^[0-9a-fA-F]+$", 2.75),
    ("^([a-z]+|[A-Z]+)$", 3.05),
    ("^([a-z0-9]+|[A-Z0-9=]+)$", 3.2),
    ("", 3.45),
)
# Names and paths can be as mixed as keys, but consist of common letter pairs, or of short parts.
COMMON_PAIRS = (
    "a[cdilmnrstu]|b[el]|c[aehiot]|d[eio]|e[acdeilmnrst]|f[io]|ge|h[aeo]|i[cdelmnorst]|ke|l[aeiloy]|m[aei]|n[acdeginost]|"
    "o[flmnrsu]|p[aelor]|qu|r[aeiost]|s[ehiost]|t[aehiorsy]|u[lnrst]|v[ei]|w[aehi]"
)
PAIR_SHARE = 0.45
PART = "[A-Za-z0-9]{8}"
# Harmless strings: numbers, UUIDs, and placeholders as documentation shows them.
ALLOWED = (
    "^[0-9+/_=-]+$",
    "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "(?i)example|sample|dummy|placeholder|your_?(key|token)|changeme",
    "(?i)abcdefgh|01234567|12345678",
)

_SPAN = "struct<start:int,kind_no:int,end:int,kind:string>"


def find_all(text: Column, pattern: str, kind_no: int, kind: str, keep=None, group: int = 0) -> Column:
    """Spans (code points, end exclusive) of a pattern's matches for whose ``group`` ``keep`` holds.

    Positions follow from the lengths of the matches and of the texts between them.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(matches, F.length).alias("length"),
        (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches).alias("found"),
    )

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["length"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"))
        kept = part["found"].isNotNull() & (keep(part["found"]) if keep else F.lit(True))
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    found = F.aggregate(parts, start, lambda s, p: add(s, p).cast(f"struct<at:int,spans:array<{_SPAN}>>"), lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def window_entropy(string: Column, window: int = WINDOW, enough: float | Column = math.inf) -> Column:
    """Highest Shannon entropy (bits a character) of the windows of a string; 0 for a shorter one.

    Once a piece of the string reaches ``enough`` bits, the rest isn't examined.

    Finding a character takes time in proportion to its place.  A long string is
    therefore cut into pieces, each of which begins with the end of the one before,
    so that no window is lost.
    """

    def examine(state: Column, piece: Column) -> Column:
        whole = F.concat(F.right(state["before"], F.lit(window - 1)), piece)
        # Bound to a name by way of an array, or else the piece would be put together again for every character.
        bits = F.transform(F.array(whole), lambda w: _piece_entropy(w, window))[0]
        best = F.when(state["best"] >= state["enough"], state["best"]).otherwise(F.greatest(state["best"], bits))
        return F.struct(piece.alias("before"), best.alias("best"), state["enough"].alias("enough"))

    enough = enough if isinstance(enough, Column) else F.lit(enough)
    start = F.struct(F.lit("").alias("before"), F.lit(0.0).alias("best"), enough.cast("double").alias("enough"))
    pieces = F.regexp_extract_all(string, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.aggregate(pieces, start, examine, lambda s: s["best"])


def _piece_entropy(string: Column, window: int) -> Column:
    """Highest entropy of the windows of a short string.

    As the window moves on, only the counts of the character that enters and of the
    one that leaves change, and with them the sum of n log n over all characters.
    """
    n_log_n = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(0.0)
    change = lambda n: n_log_n(n + 1) - n_log_n(n)

    def move(state: Column, i: Column) -> Column:
        inner = F.substring(string, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)))
        count = lambda c: (F.length(inner) - F.length(F.replace(inner, c))).cast("double")
        enters = change(count(F.substring(string, i, F.lit(1))))
        leaves = F.when(i > window, change(count(F.substring(string, i - window, F.lit(1))))).otherwise(0.0)
        total = state["total"] + enters - leaves
        bits = F.when(i >= window, math.log2(window) - total / window).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(state["best"], bits).alias("best"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(string)), start, move, lambda s: s["best"])


def looks_random(string: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Whether a window of the string is as mixed as random characters of its class, and neither words nor an allowed pattern explain it."""
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | string.rlike(pattern)
    needed = F.coalesce(*[F.when(string.rlike(pattern), bits) for pattern, bits in CLASS_BITS])
    pairs = F.regexp_count(F.lower(string), F.lit(f"(?={COMMON_PAIRS})"))
    wordless = string.rlike(PART) & (pairs < PAIR_SHARE * (F.length(string) - 1))
    return ~harmless & wordless & (window_entropy(string, enough=needed) >= needed)


def scan_secrets(documents: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add the secrets found in each document's ``text``.

    ``known_secrets`` holds assignments of 6 or more characters to words such as
    password or token (``assign``), access key ids (``access``) and long hexadecimal
    strings (``hex``).  ``secrets`` adds ``random`` strings that overlap none of
    these.  Both are arrays of (start, kind_no, end, kind), by start and then kind.
    Missing and empty texts have none.  Columns of these names are replaced.
    """
    text = text_or_empty()
    known = F.concat(
        find_all(text, ASSIGNMENT, 0, "assign", lambda value: F.length(value) >= 6, group=2),
        find_all(text, ACCESS_KEY, 1, "access"),
        find_all(text, HEX, 2, "hex"),
    )
    scanned = documents.withColumn("known_secrets", F.array_sort(known))
    overlaps = lambda a: F.exists("known_secrets", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]))
    random = F.filter(find_all(text, CANDIDATE, 3, "random", lambda s: looks_random(s, allowed)), lambda a: ~overlaps(a))
    return scanned.withColumn("secrets", F.array_sort(F.concat("known_secrets", random)))


def span_list(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
