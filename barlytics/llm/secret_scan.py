"""Find secrets by known shapes and by how random a token looks.

Everything is a SQL expression on the text.  Known shapes are regular
expressions.  Other long tokens get an encoding (hex, base32, base64, or
letters of one case with digits) and
three tests of their symbols: chi-squared for a uniform use of the alphabet,
the runs test, and lag-one correlation.  Tokens that the tests tell from
random ones, with the false-discovery rate held within each length band, are
ordinary identifiers; the others are reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from .names import unused_name

SHAPES = {
    "assign": r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{14,})",
    "hex": r"([0-9a-f]{16,})",
}
"""Known shapes; the group is the secret itself."""

MIN_ASSIGNED = 12
"""Shortest value that counts as assigned to a secret's name."""

TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])([A-Za-z0-9+/_-]{20,}={0,2})(?![A-Za-z0-9+/_=-])"
"""A token with a digit that is long enough to be tested; it may follow an equals sign."""

ONE_CASE = {
    "lower": "(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{20,}",
    "upper": "(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{20,}",
}
"""Keys of digits and letters of one case; shorter pieces between dashes are names, not keys."""

NEEDED = {"assign": "[:=]", "access": "AKIA", "hex": None, "random": "[0-9]"}
"""What a text must hold for a kind to match; it spares most texts the slower search."""

ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "abcdefghijklmnopqrstuvwxyz0123456789",
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}

BANDS = (20, 28, 40, 64, 128)
"""Shortest length of each band in which false discoveries are counted."""

DISCOVERY_RATE = 0.05

_SPANS = "array<struct<start:int,end:int,rank:int,kind:string,value:string>>"


def spans_of(text: Column, kind: str, pattern: str, rank: int) -> Column:
    """Leftmost non-overlapping matches with start and end in code points."""
    found, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(k)) for k in (0, 1))
    pieces = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"),
                          found.alias("found"), values.alias("value"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["found"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            piece["value"].alias("value")))).cast(_SPANS).alias("spans"))

    none = F.array().cast(_SPANS)
    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    possible = text.rlike(NEEDED[kind]) & text.rlike(pattern) if NEEDED[kind] else text.rlike(pattern)
    return F.when(possible, spans).otherwise(none)


def encoding_of(value: Column) -> Column:
    """The encoding that a token's symbols fit, or null for plain words and numbers."""
    has = lambda symbols: value.rlike(f"[{symbols}]")
    return F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$") & has("0-9") & has("A-Fa-f"), "hex") \
        .when(value.rlike("^[A-Z2-7]+=*$") & has("2-7") & has("A-Z"), "base32") \
        .when(has("0-9") & has("A-Z") & has("a-z"), "base64") \
        .when(value.rlike(ONE_CASE["lower"]), "lower").when(value.rlike(ONE_CASE["upper"]), "upper")


def _tail(z: Column) -> Column:
    """Upper tail of the standard normal distribution, by its logistic approximation."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(z * 1.5976 + z * z * z * 0.07056))


def structure_p(places: Column, size: Column) -> Column:
    """Chance that random symbols look at least as structured as these, over three tests.

    ``places`` are the symbols' numbers in an alphabet of ``size``.
    """
    total = lambda items, of: F.aggregate(items, F.lit(0.0), lambda a, v: a + of(v))
    pairs = F.arrays_zip(F.slice(places, F.lit(1), F.size(places) - 1).alias("a"),
                         F.slice(places, F.lit(2), F.size(places) - 1).alias("b"))
    upper = lambda v: v >= size / 2

    def tests(m: Column) -> Column:
        n, high, middle = m["n"], m["high"], m["sum"] / m["n"]
        uniform = (m["squares"] * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        mean = 2 * high * (n - high) / n + 1
        runs = (m["changes"] + 1 - mean) / F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-3)))
        serial = (m["products"] / n - middle * middle) / F.greatest(m["powers"] / n - middle * middle, F.lit(1e-3))
        least = F.least(_tail(uniform), 2 * _tail(F.abs(runs)), 2 * _tail(F.abs(serial) * F.sqrt(n)))
        return F.least(3 * least, F.lit(1.0))

    return _let(F.struct(
        F.size(places).cast("double").alias("n"), total(places, lambda v: v).alias("sum"),
        total(places, lambda v: v * v).alias("powers"), total(places, lambda v: upper(v).cast("double")).alias("high"),
        total(F.array_distinct(places), lambda k: F.pow(F.size(F.filter(places, lambda v: v == k)), F.lit(2))).alias("squares"),
        total(pairs, lambda p: (upper(p["a"]) != upper(p["b"])).cast("double")).alias("changes"),
        total(pairs, lambda p: p["a"] * p["b"]).alias("products")), tests)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def tokens_of(text: Column) -> Column:
    """Tokens with an encoding, each with its length band and the level of its test result.

    The level is the whole number of twentieths in ``-log10(p)``.
    """
    found = F.transform(spans_of(text, "random", TOKEN, len(SHAPES)),
                        lambda s: F.struct(s.alias("span"), encoding_of(s["value"]).alias("kind")))
    alphabets = F.create_map(*(F.lit(x) for pair in ALPHABETS.items() for x in pair))
    spelled = F.transform(F.filter(found, lambda t: t["kind"].isNotNull()), lambda t: F.struct(
        t["span"].alias("span"), alphabets[t["kind"]].alias("alphabet"),
        F.translate(F.when(t["kind"] == "hex", F.lower(t["span"]["value"]))
                    .when(t["kind"] == "lower", F.regexp_extract(t["span"]["value"], ONE_CASE["lower"], 0))
                    .when(t["kind"] == "upper", F.regexp_extract(t["span"]["value"], ONE_CASE["upper"], 0))
                    .otherwise(t["span"]["value"]), "-_=", "+/")
        .alias("symbols")))
    placed = F.transform(spelled, lambda t: F.struct(
        t["span"].alias("span"), F.char_length(t["alphabet"]).alias("size"),
        F.transform(F.split(t["symbols"], ""), lambda c: F.instr(t["alphabet"], c) - 1).alias("places")))
    band = lambda t: sum(((F.size(t["places"]) >= least).cast("int") for least in BANDS), F.lit(0))
    return F.transform(placed, lambda t: F.struct(
        t["span"].alias("span"), band(t).alias("band"),
        F.floor(-20 * F.log10(structure_p(t["places"], t["size"]))).cast("int").alias("level")))


def structured_levels(docs: DataFrame, text: str = "text", rate: float = DISCOVERY_RATE) -> dict[int, int]:
    """For each length band, the lowest level at which tokens are told from random ones.

    The step-up rule for the false-discovery rate runs on counts by band and
    level, at most a few thousand numbers however large the corpus is.
    """
    counts = docs.select(F.explode(tokens_of(F.col(text))).alias("t")).groupBy("t.band", "t.level").count().collect()
    levels: dict[int, int] = {}
    for band in {r.band for r in counts}:
        mine = sorted((r.level, r["count"]) for r in counts if r.band == band)
        total = above = sum(n for _, n in mine)
        levels[band] = 1 << 20
        for level, n in mine:
            if 10 ** (-level / 20) * total <= rate * above:
                levels[band] = level
                break
            above -= n
    return levels


def with_secrets(docs: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``out`` of secrets: ``start``, ``end``, ``rank``, ``kind`` and ``value``.

    Positions are code points with the end exclusive, in order of start and
    then of kind.  Shapes may overlap each other; a random-looking token is
    added only where no shape matches.  A null text has none, and a column
    called ``out`` is replaced.  The corpus is read once more than the plan
    shows, to count test results.
    """
    levels = structured_levels(docs, text)
    body = F.coalesce(F.col(text), F.lit(""))
    shapes = [F.filter(spans_of(body, kind, pattern, rank),
                       lambda s: (s["kind"] != "assign") | (F.char_length(s["value"]) >= MIN_ASSIGNED))
              for rank, (kind, pattern) in enumerate(SHAPES.items())]
    limit = F.create_map(*(F.lit(x) for pair in (levels or {-1: 0}).items() for x in pair))
    random = F.transform(F.filter(tokens_of(body), lambda t: t["level"] < limit[t["band"]]), lambda t: t["span"])
    shaped, loose = unused_name(docs, f"{out}_shaped"), unused_name(docs, f"{out}_loose")
    found = docs.withColumns({shaped: F.concat(*shapes), loose: random})
    added = F.filter(loose, lambda r: ~F.exists(shaped, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
    return found.withColumn(out, F.array_sort(F.concat(shaped, added), lambda a, b: F.when(
        (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["rank"] < b["rank"])), -1)
        .when((a["start"] == b["start"]) & (a["rank"] == b["rank"]), 0).otherwise(1))).drop(shaped, loose)


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret's stretch of text replaced by ``mark``."""
    secrets = unused_name(docs, "secrets")
    found = with_secrets(docs, text, secrets)
    body = F.col(text)

    def cut(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(fresh, F.concat(
            done["text"], F.substring(body, done["at"] + 1, span["start"] - done["at"]), F.lit(mark)))
            .otherwise(done["text"]).alias("text"))

    clean = F.aggregate(secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                        lambda done: F.concat(done["text"], F.substring(body, done["at"] + 1, F.char_length(body))))
    return found.withColumn(text, F.when(F.size(secrets) > 0, clean).otherwise(body)).select(*docs.columns)
