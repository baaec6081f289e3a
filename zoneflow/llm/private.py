"""Personal data in texts: exact formats, and look-alikes chosen by boosted trees.

Formats (mail and network addresses, payment cards, phone numbers) are found by
pattern and check. Generous generators then propose further spans, and boosted
trees select those that look like personal data but miss a format by a little.
The trees see every span without its telling mark (a leading plus, the spelling
of @), so checked mail addresses and phone numbers can stand for look-alikes. All
of it runs as Spark column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.tables import stored

# Possessive repeats and look-behinds match what the plain patterns match, without backtracking over long runs.
LOCAL = "[A-Za-z0-9._%+-]"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
AT = r"\s?(?:@|\(at\)|\[at\])\s?"
GENERATORS = {
    "address": rf"(?<![^\s<(\[,;:])(?:[^\s@(\[]|\((?!at\))|\[(?!at\])){{1,64}}+{AT}[^\s@]{{1,255}}+",
    "number": r"\+?[0-9](?:[\x20().-]{0,2}+[0-9]){6,40}+",
}
CONTEXT = 12
FEATURES = ["digits", "breaks", "letters", "cue"]
HOST = rf"{AT}(?:[A-Za-z0-9-]++\.)+[A-Za-z]{{2}}"
# What a phone number or mail address can do without: the country code, or all names but the last before the @ and the last two after it.
EXTRAS = {"phone": r"\A[0-9]{1,3}[\x20().-]+", "email": r"[^.@]+\.(?=[^@]*@|[^.@]+\.)"}
DATE = r"\A(?:(?:19|20)[0-9]{2}([.\x20-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([.\x20-])[01]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])"
DECIMAL_OR_VERSION = r"\A[0-9]+\.[0-9]+(?:\.[0-9]+\.[0-9]+)?\z"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    doubled = lambda d, i: F.when(i % 2 == 1, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    digits = F.transform(F.filter(F.split(F.reverse(_digits(value)), ""), lambda c: c != ""), lambda c: c.cast("int"))
    return F.aggregate(F.transform(digits, doubled), F.lit(0), lambda total, d: total + d) % 10 == 0


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"\A{OCTET}(?:\.{OCTET}){{3}}\z"),
    "card": lambda v: F.when(F.length(_digits(v)).between(13, 19), _luhn(v)).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _with_matches(docs: DataFrame, name: str, kind: str, pattern: str) -> DataFrame:
    """``docs`` with an array of (kind, start, end, value) for every match in ``text``, in code points."""
    lengths = lambda parts: F.transform(parts, lambda p: F.length(p))
    total = lambda parts: F.aggregate(parts, F.lit(0), lambda t, n: t + n)
    gaps, values, sizes = f"_{name}_gaps", f"_{name}_values", f"_{name}_sizes"
    start = lambda i: total(F.slice(gaps, F.lit(1), i + 1)) + total(F.slice(sizes, F.lit(1), i))
    found = lambda v, i: F.struct(F.lit(kind).alias("kind"), start(i).alias("start"), (start(i) + F.length(v)).alias("end"), v.alias("value"))
    return (
        docs.withColumn(values, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        .withColumn(gaps, F.when(F.size(values) > 0, lengths(F.split("text", pattern, -1))))
        .withColumn(sizes, lengths(F.col(values)))
        .withColumn(name, F.transform(values, found))
        .drop(gaps, values, sizes)
    )


def with_formats(docs: DataFrame) -> DataFrame:
    """``docs`` with one array column of checked spans for each format."""
    for kind, pattern in PATTERNS.items():
        check = CHECKS[kind]
        docs = _with_matches(docs, kind, kind, pattern).withColumn(kind, F.filter(kind, lambda s: check(s["value"])))
    return docs


def _plain(value: Column) -> Column:
    """``value`` without the marks that tell a checked format from its look-alikes."""
    return F.regexp_replace(F.regexp_replace(value, r"\A\+", ""), AT, "@")


def _before(s: Column) -> Column:
    return F.substring(F.col("text"), F.greatest(s["start"] - CONTEXT + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT)))


def _features(s: Column, plain: Column) -> list[Column]:
    count = lambda p: F.regexp_count(plain, F.lit(p)).cast("double")
    flag = lambda c: c.cast("double")
    return [
        count("[0-9]").alias("digits"), count(r"[\x20().-]+").alias("breaks"),
        flag(plain.rlike(r"\p{L}")).alias("letters"), flag(_before(s).rlike(r"[:=]\s*\z")).alias("cue"),
    ]


def _impersonal(s: Column) -> Column:
    """Whether a proposed span is clearly no personal data.

    True of numbers within a longer word, of less than 9 or more than 15 digits,
    or written as a date, decimal or version, and of an @ without a host name or
    before a user name. Long numbers with breaks can be several in a row, such as
    a phone number before a card, and stay open.
    """
    value = s["value"]
    word = r"[\p{L}\p{N}_]"
    inside = _before(s).rlike(rf"{word}\z") | F.substring(F.col("text"), s["end"] + 1, F.lit(1)).rlike(word)
    number = inside | (F.length(_digits(value)) < 9) | value.rlike(r"\A\+?[0-9]{16,}\z") | value.rlike(DATE) | value.rlike(DECIMAL_OR_VERSION)
    return F.when(s["kind"] == "number", number).otherwise(~value.rlike(HOST) | value.rlike(r"\s@\S"))


def _with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``candidates``: proposed spans that overlap no checked span, with their features."""
    for name, pattern in GENERATORS.items():
        docs = _with_matches(docs, f"_{name}", name, pattern)
    described = lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _impersonal(s).alias("impersonal"), *_features(s, _plain(s["value"]))
    )
    new = lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    proposed = F.filter(F.concat(*(f"_{name}" for name in GENERATORS)), new)
    docs = docs.withColumn("_base", F.concat(*PATTERNS)).withColumn("candidates", F.transform(proposed, described))
    return docs.drop("_base", *(f"_{n}" for n in GENERATORS))


def _examples(docs: DataFrame) -> DataFrame:
    """Labelled spans: checked mail addresses and phone numbers, in full and in their shortest form, against impersonal candidates."""
    example = lambda s, label, features: F.struct(s["start"].alias("start"), F.lit(label).alias("label"), *features)
    known = lambda kind, plain: F.transform(kind, lambda s: example(s, 1.0, _features(s, plain(s["value"]))))
    full = [known(kind, _plain) for kind in EXTRAS]
    shortest = [known(kind, lambda v, extra=extra: F.regexp_replace(_plain(v), extra, "")) for kind, extra in EXTRAS.items()]
    others = F.transform(F.filter("candidates", lambda c: c["impersonal"]), lambda c: example(c, 0.0, [c[f].alias(f) for f in FEATURES]))
    spans = F.concat(*full, *shortest, others)
    return _with_candidates(with_formats(docs)).select("doc_id", F.explode(spans).alias("e")).select("doc_id", "e.*")


@dataclass(frozen=True)
class SpanSelector:
    """Boosted trees as nested (feature, threshold, left, right) with a number at each leaf; no tree selects nothing."""

    trees: tuple = ()
    threshold: float = float("inf")

    def margin(self, span: Column) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            name, at, left, right = node
            return F.when(span[name] <= at, value(left)).otherwise(value(right))

        return sum((value(t) for t in self.trees), F.lit(0.0))


def _nested(node, weight: float):
    if node.subtreeDepth() == 0:
        return weight * float(node.prediction())
    split = node.split()
    return FEATURES[split.featureIndex()], float(split.threshold()), _nested(node.leftChild(), weight), _nested(node.rightChild(), weight)


def fit_selector(docs: DataFrame, trees: int = 10, depth: int = 3, precision: float = 0.98) -> SpanSelector:
    """Fit on the labelled spans of all documents.

    Spans with the same features and label are one row with their number as its
    weight, so the trees read a small table however many documents there are.
    Half of the spans fit the trees; on the other half the threshold is
    halfway below the lowest level at which ``precision`` of the selected are
    personal, with both kinds counted as equally frequent. Without both kinds of example nothing is
    selected.
    """
    spans = _examples(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    fit = (F.xxhash64("doc_id", "start") % 2 == 0).alias("fit")
    rows = stored(spans.groupBy(fit, "label", *FEATURES).agg(F.count("*").cast("double").alias("n")), "spans")
    if rows.where("fit").select("label").distinct().count() < 2:
        return SpanSelector()
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.where("fit"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, weightCol="n").fit(table)
    nested = tuple(_nested(t._call_java("rootNode"), float(w)) for t, w in zip(model.trees, model.treeWeights))
    margin = SpanSelector(nested).margin(F.struct(*FEATURES))
    levels = rows.where("NOT fit").groupBy(F.round(margin, 2).alias("m")).agg(F.sum(F.col("label") * F.col("n")), F.sum("n")).orderBy(F.desc("m")).collect()
    positives = sum(positive for _, positive, _ in levels)
    negatives = sum(n for *_, n in levels) - positives
    if not positives or not negatives:
        return SpanSelector()
    threshold, good, bad = float("inf"), 0.0, 0.0
    below = [level for level, *_ in levels[1:]] + [levels[-1][0]]
    for (level, positive, n), following in zip(levels, below):
        good, bad = good + positive / positives, bad + (n - positive) / negatives
        if good >= precision * (good + bad):
            threshold = (level + following) / 2
    return SpanSelector(nested, threshold)


def find_personal_data(docs: DataFrame, selector: SpanSelector) -> DataFrame:
    """``doc_id``, the spans of each format, and ``added``, the selected look-alikes that overlap none of them.

    Spans are (kind, start, end) in code points with the end exclusive. Every
    row is kept; NULL and empty texts have no span. Other columns are not read.
    """
    rows = _with_candidates(with_formats(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))))
    chosen = F.filter("candidates", lambda c: ~c["impersonal"] & (F.round(selector.margin(c), 2) >= selector.threshold))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select("doc_id", *(plain(F.col(k)).alias(k) for k in PATTERNS), plain(chosen).alias("added"))
