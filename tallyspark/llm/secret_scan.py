"""Secrets in texts: known credential formats, and strings too random for prose.

Known formats are found by pattern. Beyond them, every long token is put to a
battery of randomness tests over the alphabet of its inferred encoding:
chi-squared uniformity, a runs test and a test of serial correlation. A token
that passes is a discovery if ordinary writing of that length would rarely look
as even; how rarely is settled over the whole corpus by false-discovery control
within bands of token length, since short tokens carry little evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shared import written

# Kinds of spans in the order that settles ties between spans of one start.
KINDS = ("assign", "access", "hex", "random")

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")  # runs are maximal, so this equals all runs less the short ones
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

# Encodings by their symbols, smallest alphabet first, and how likely two
# symbols of ordinary writing are equal within that alphabet.
ENCODINGS = (
    ("hex", "0123456789abcdef", 0.16),
    ("HEX", "0123456789ABCDEF", 0.16),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066),
    ("letters", "abcdefghijklmnopqrstuvwxyz", 0.066),
    ("base36", "abcdefghijklmnopqrstuvwxyz0123456789", 0.055),
    ("BASE36", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 0.055),
    ("base62", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 0.06),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.06),
    ("base64url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", 0.06),
)
_VALUES = {name: {c: i for i, c in enumerate(symbols)} for name, symbols, _ in ENCODINGS}

# Share of neighbouring symbols in writing of which one is a digit and the other isn't, taken high.
DIGIT_CHANGES = 0.1

BATTERY_LEVEL = 0.01  # a random token fails the battery this often
BAND_STARTS = (20, 28, 40, 64)  # token lengths at which a new band begins
P_STEPS = 10  # steps per power of ten in which p-values are counted

SPAN = T.StructType(
    [
        T.StructField("start", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("band", T.IntegerType()),
        T.StructField("log_p", T.DoubleType()),
    ]
)


def _normal_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def battery(token: str) -> tuple[str, float, float] | None:
    """(encoding, p that a random token looks this uneven, p that writing looks this even).

    None if no encoding holds all symbols, or the token is one number.
    """
    body = token.rstrip("=")
    if body.isdigit():
        return None
    for name, symbols, alike in ENCODINGS:
        values = _VALUES[name]
        if all(c in values for c in body):
            break
    else:
        return None
    n, size = len(body), len(symbols)
    pairs = n * (n - 1) / 2
    equal = sum(c * (c - 1) / 2 for c in Counter(body).values())
    x = [values[c] for c in body]

    chi2 = size * (2 * equal + n) / n - n
    uniform = _normal_tail((chi2 - (size - 1)) / math.sqrt(2 * (size - 1) * (1 - 1 / n)))

    high = [v >= size / 2 for v in x]
    a = sum(high)
    b = n - a
    if a == 0 or b == 0:
        runs_p = 2.0 ** (1 - n)
    else:
        runs = 1 + sum(p != q for p, q in zip(high, high[1:]))
        mean = 1 + 2 * a * b / n
        var = max((mean - 1) * (mean - 2) / (n - 1), 1e-9)
        runs_p = 2 * _normal_tail(abs(runs - mean) / math.sqrt(var))

    middle = sum(x) / n
    spread = sum((v - middle) ** 2 for v in x)
    serial = sum((p - middle) * (q - middle) for p, q in zip(x, x[1:])) / spread if spread else 1.0
    serial_p = 2 * _normal_tail(abs(serial + 1 / n) * math.sqrt(n))

    as_random = min(1.0, 3 * min(uniform, runs_p, serial_p))
    # Pairs of equal symbols in writing: their count varies more than a Poisson count.
    z = (pairs * alike - equal) / math.sqrt(2 * pairs * alike)
    if "0" in symbols:
        # Digits in writing stand together, as in "part12"; those of a random token are scattered.
        changes = sum(p.isdigit() != q.isdigit() for p, q in zip(body, body[1:]))
        usual = (n - 1) * DIGIT_CHANGES
        z = (z + (changes - usual) / math.sqrt(2 * usual)) / math.sqrt(2)
    as_writing = _normal_tail(z)
    return name, as_random, as_writing


def _spans(text: str | None) -> list[tuple]:
    if not text:
        return []
    found = []
    low = text.lower()
    if any(word in low for word in _KEYWORDS):
        found += [(m.start(), 0, m.end(), "assign", -1, 0.0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), "access", -1, 0.0) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end(), "hex", -1, 0.0) for m in _HEX.finditer(text)]
    known = sorted((s[0], s[2]) for s in found)
    at = 0
    for m in _TOKEN.finditer(text):
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        if at < len(known) and known[at][0] < m.end():
            continue
        if (result := battery(m[0])) and result[1] >= BATTERY_LEVEL:
            band = sum(len(m[0]) >= start for start in BAND_STARTS) - 1
            found.append((m.start(), 3, m.end(), "random", band, math.log10(max(result[2], 1e-300))))
    return sorted(found)


@F.arrow_udf(T.ArrayType(SPAN))
def _find_spans(texts: pa.Array) -> pa.Array:
    names = SPAN.fieldNames()
    rows = [[dict(zip(names, s)) for s in _spans(t.as_py())] for t in texts]
    kind = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("band", pa.int32()), ("log_p", pa.float64())])
    return pa.array(rows, pa.list_(kind))


def discovery_limits(counts: list[tuple[int, int, int]], rate: float) -> dict[int, float]:
    """Largest log10 p-value that counts as a discovery, per band.

    ``counts`` are (band, step, tokens), where step k holds the p-values of at
    most ``10 ** (-k / P_STEPS)``. Benjamini and Hochberg's rule: the largest p
    for which tokens x p is at most ``rate`` times the tokens up to p.
    """
    limits: dict[int, float] = {}
    for band in {c[0] for c in counts}:
        own = sorted(((step, n) for b, step, n in counts if b == band), reverse=True)
        total, so_far = sum(n for _, n in own), 0
        for step, n in own:
            so_far += n
            if total * 10 ** (-step / P_STEPS) <= rate * so_far:
                limits[band] = -step / P_STEPS
    return limits


def scan_secrets(frame: DataFrame, text: str, rate: float = 0.01) -> DataFrame:
    """Every row of ``frame`` with ``spans`` in place of the column ``text``.

    ``spans`` lists (start, rank, end, kind, band, log_p) by start: offsets in code
    points, end exclusive; kind is one of ``KINDS``. Spans of the three known
    formats don't depend on other rows. Spans of kind ``random`` lie outside
    those; at most about ``rate`` of them are ordinary writing. NULL and empty
    texts have no spans; repeated rows are scanned alike. A column ``spans`` of
    ``frame`` is replaced.
    """
    kept = [c for c in frame.columns if c not in (text, "spans")]
    scanned = written(frame.select(*kept, _find_spans(text).alias("spans")), "secrets")
    step = F.floor(-F.col("s.log_p") * P_STEPS).cast("int")
    counts = (
        scanned.select(F.explode("spans").alias("s"))
        .filter("s.kind = 'random'")
        .groupBy("s.band", step.alias("step"))
        .agg(F.count("*").alias("n"))
        .collect()  # a row per band and step of p: at most a few thousand
    )
    limits = discovery_limits([(r["band"], r["step"], r["n"]) for r in counts], rate)

    def sure(s):
        ok = s["kind"] != "random"
        for band, limit in sorted(limits.items()):
            ok = ok | ((s["band"] == band) & (s["log_p"] <= limit))
        return ok

    return scanned.withColumn("spans", F.filter("spans", sure))
