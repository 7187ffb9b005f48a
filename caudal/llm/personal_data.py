"""Find and redact personal data with DataFrame expressions alone.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  They miss what is written unusually, such as two card numbers in
a row or "name (at) host.org".  So generous patterns propose further, overlapping spans,
boosted trees judge them by format and context, and those above the calibrated
threshold of their kind are added.  The trees learn from strict finds that are written
anew in unusual ways within their own texts, and are applied as one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.workspace import drawn

KINDS = ("email", "ip", "card", "phone")

SAMPLE_ROWS = 20_000
"""About how many texts with a digit or an @ the trees are drawn from; half of them are for the fit."""

PRECISION = 0.95
"""Share of a kind's accepted spans that must be right on texts kept from the fit, where every find is written anew."""

# A run of name characters or digits is entered at its start or where the last match ended.
# Any later start fails as the first did, so this finds the same spans in linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENEROUS = {
    "address": r"(?i)(?:\G|(?<![a-z0-9._%+-]))[a-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[a-z0-9-]++(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[a-z0-9-]++)++",
    "number": r"(?<![0-9A-Za-z.])[0-9](?:[.-]?[0-9]){6,}+(?![A-Za-z])",
    "dialled": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,3}?(?![0-9])",
    "grouped": r"(?<![0-9A-Za-z])[(+]?[0-9](?:[ ().-]{0,2}[0-9]){8,18}+(?![0-9A-Za-z])",
    "bracketed": r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])",
}
UNUSUAL = {
    "email": [("@", " (at) "), ("@", "[at]"), ("@", " @ "), (r"\.(?=[^.@]*$)", " (dot) ")],
    "ip": [(r"\.", "[.]"), (r"\.", "(.)")],
    "card": [("[ -]?([0-9]{4})[ -]?(?=[0-9])", "$1."), ("[ -]?([0-9]{4})[ -]?(?=[0-9])", "$1  "), ("[ -]", "")],
    "phone": [(r"^\+", "00"), (r"^\+", ""), ("[ ().-]+", "."), ("[ ().-]+", "")],
}
"""Other ways to write each kind, as a pattern and what takes its place."""
LABELS = r"(?i)(?:mail|phone|tel|mobile|call|fax|card|visa|account|address|\bip\b)[^\n]{0,12}$"
"""A word that announces personal data just before it."""

FEATURES = ("chars", "digits", "groups", "dots", "at_sign", "plus", "checksum", "small_parts", "announced", "in_line")
SPAN = "array<struct<start: int, kind_order: int, stop: int, kind: string, hit: string>>"


def _spans(text: Column, pattern: str, kind: str, order: int) -> Column:
    """Matches with their places in code points: the gaps between them tell how far each lies."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def add(found: Column, step: Column) -> Column:
        start = found["at"] + F.length(step["gap"])
        stop = start + F.length(step["hit"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), stop.alias("stop"), F.lit(kind).alias("kind"), step["hit"].alias("hit"))
        return F.struct(stop.alias("at"), F.concat(found["spans"], F.array(span)).cast(SPAN).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(F.filter(steps, lambda s: s["hit"].isNotNull()), none, add, lambda found: found["spans"])


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double, less 9 above 9."""

    def worth(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (1 + place % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    places = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    return F.aggregate(F.transform(places, worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _accepted(span: Column) -> Column:
    """What a strict match must fulfil besides its pattern."""
    hit, kind = span["hit"], span["kind"]
    small = F.forall(F.split(hit, r"\."), lambda part: part.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z"))
    digits = _digits(hit)
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def strict_spans(text: Column) -> Column:
    """Spans of the strict patterns, sorted by start and then kind; empty for a text without any or null."""
    none = F.array().cast(SPAN)
    needs = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    found = [
        F.when(needs.get(kind, text.rlike("[0-9]")), F.filter(_spans(text, STRICT[kind], kind, order), _accepted)).otherwise(none)
        for order, kind in enumerate(KINDS)
    ]
    return F.array_sort(F.concat(*found))


def proposed_spans(text: Column) -> Column:
    """Spans of the generous patterns with their features; the kind follows from the format."""
    none = F.array().cast(SPAN)
    gates = {"address": text.rlike(r"(?i)@|[(\[]at[)\]]")}
    found = F.concat(*[
        F.when(gates.get(name, text.rlike("[0-9]")), _spans(text, pattern, name, 0)).otherwise(none)
        for name, pattern in GENEROUS.items()
    ])

    def described(span: Column) -> Column:
        hit, digits = span["hit"], _digits(span["hit"])
        before = F.substring(text, F.greatest(span["start"] - 29, F.lit(1)), F.least(span["start"], F.lit(30)))
        dots = F.length(hit) - F.length(F.replace(hit, F.lit("."), F.lit("")))
        email = span["kind"] == "address"
        small = F.regexp_replace(hit, r"[\[\]()]", "").rlike(r"^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}\z")
        order = F.when(email, 0).when(small, 1).when(F.length(digits) >= 14, 2).otherwise(3)
        values = {
            "chars": F.length(hit), "digits": F.length(digits), "groups": F.size(F.split(hit, "[^0-9]+")), "dots": dots,
            "at_sign": email, "plus": hit.startswith("+") | before.endswith("+"),
            "checksum": F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False), "small_parts": small,
            "announced": before.rlike(LABELS), "in_line": ~before.rlike(r"(?:^|\n)\z"),
        }
        return F.struct(
            span["start"].alias("start"), order.alias("kind_order"), span["stop"].alias("stop"),
            F.element_at(F.array(*map(F.lit, KINDS)), order + 1).alias("kind"), hit.alias("hit"),
            *(values[name].cast("double").alias(name) for name in FEATURES),
        )

    return F.transform(found, described)


def _unusual(span: Column) -> Column:
    """The span's text in one of the other ways to write its kind, by its hash, or as it is."""
    choice = F.xxhash64(span["hit"], span["start"])
    written = span["hit"]
    for kind, ways in UNUSUAL.items():
        for k, (pattern, new) in enumerate(ways):
            chosen = (span["kind"] == kind) & (F.pmod(choice, F.lit(len(ways) + 1)) == k)
            written = F.when(chosen, F.regexp_replace(span["hit"], pattern, new)).otherwise(written)
    return written


def written_anew(text: str, spans: str) -> Column:
    """``text`` with its spans written in unusual ways, and ``planted``, where they are now.

    Of spans that overlap only the first is written anew and counts.
    """
    planted = "array<struct<start: int, stop: int, kind_order: int>>"
    rewritten = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind_order"].alias("kind_order"), _unusual(s).alias("new")))

    def add(done: Column, span: Column) -> Column:
        start = done["size"] + span["start"] - done["at"]
        stop = start + F.length(span["new"])
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        place = F.struct(start.alias("start"), stop.alias("stop"), span["kind_order"].alias("kind_order"))
        return F.when(span["start"] < done["at"], done).otherwise(F.struct(
            span["stop"].alias("at"), stop.alias("size"), F.concat(done["parts"], F.array(gap, span["new"])).alias("parts"),
            F.concat(done["planted"], F.array(place)).cast(planted).alias("planted"),
        ))

    none = F.struct(
        F.lit(0).alias("at"), F.lit(0).alias("size"), F.array().cast("array<string>").alias("parts"), F.array().cast(planted).alias("planted")
    )
    return F.aggregate(rewritten, none, add, lambda done: F.struct(
        F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))).alias("text"), done["planted"].alias("planted"),
    ))


@dataclass
class SpanModel:
    """Boosted trees as nested (feature, threshold, left, right) or leaf values, and the least score to accept for each kind."""

    trees: list
    thresholds: list[float]

    def accepts(self, span: Column) -> Column:
        return self.score(span) >= F.element_at(F.array(*map(F.lit, self.thresholds)), span["kind_order"] + 1)

    def score(self, span: Column) -> Column:
        def grown(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(span[FEATURES[feature]] <= threshold, grown(left)).otherwise(grown(right))

        return sum((grown(tree) for tree in self.trees), F.lit(0.0))


def _tree(node, weight: float):
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction() * weight)
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild(), weight), _tree(node.rightChild(), weight)


def fit_spans(docs: DataFrame, text: str = "text", order: str = "doc_id") -> SpanModel:
    """Fit on half of about ``SAMPLE_ROWS`` texts drawn by a hash of ``order``, and calibrate each kind on all other texts.

    In all of them the strict finds are written anew.  A proposed span is right
    if it is one of these, with its kind and its ends.  If no proposed span is
    right or all are, nothing is ever added.
    """
    likely = docs.where(F.col(text).rlike("[0-9]|@|[(\\[]at[)\\]]")).select(F.col(order).alias("order"), F.col(text).alias("text"))
    fit = drawn("order", likely.count(), SAMPLE_ROWS) & (F.pmod(F.xxhash64("order"), F.lit(2)) == 0)
    right = F.exists("planted", lambda p: (p["kind_order"] == F.col("span.kind_order")) & (p["start"] == F.col("span.start")) & (p["stop"] == F.col("span.stop")))

    def judged(texts: DataFrame) -> DataFrame:
        anew = texts.select("text", strict_spans(F.col("text")).alias("strict")).select(written_anew("text", "strict").alias("anew"))
        spans = anew.select("anew.text", "anew.planted").select("planted", F.explode(proposed_spans(F.col("text"))).alias("span"))
        return spans.select(right.cast("double").alias("label"), "span")

    never = [float("inf")] * len(KINDS)
    rows = judged(likely.where(fit)).cache()
    try:
        if {r.label for r in rows.select("label").distinct().collect()} != {0.0, 1.0}:
            return SpanModel([], never)
        flat = rows.select("label", *(F.col(f"span.{name}") for name in FEATURES))
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(flat)
        fitted = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=5).fit(vectors.select("label", "features"))
        trees = [_tree(tree._call_java("rootNode"), weight) for tree, weight in zip(fitted.trees, fitted.treeWeights)]
        model = SpanModel(trees, never)
        scores = judged(likely.where(~fit)).groupBy("span.kind_order", F.round(model.score(F.col("span")), 2).alias("score")).agg(
            F.sum("label").alias("good"), F.count("*").alias("all")
        )
        counts = {order: [0, 0] for order in range(len(KINDS))}
        for row in scores.orderBy(F.desc("score")).collect():
            count = counts[row.kind_order]
            count[0], count[1] = count[0] + row.good, count[1] + row["all"]
            if count[0] >= PRECISION * count[1]:
                model.thresholds[row.kind_order] = row.score - 0.005
        return model
    finally:
        rows.unpersist()


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add the columns ``strict_spans`` and ``personal_spans`` (those and the accepted proposals).

    Spans count code points from 0 and exclude their end.  A proposal that
    overlaps a strict span is left out.  A null text has empty lists.
    """
    found = docs.withColumns({
        "strict_spans": F.coalesce(strict_spans(F.col(text)), F.array().cast(SPAN)),
        "_proposed": F.coalesce(proposed_spans(F.col(text)), F.array()) if model.trees else F.array().cast(SPAN),
    })
    if not model.trees:
        return found.withColumn("personal_spans", F.col("strict_spans")).drop("_proposed")

    def added(span: Column) -> Column:
        apart = F.forall("strict_spans", lambda s: (s["stop"] <= span["start"]) | (s["start"] >= span["stop"]))
        return apart & model.accepts(span)

    plain = F.transform(F.filter("_proposed", added), lambda s: F.struct(*(s[n].alias(n) for n in ("start", "kind_order", "stop", "kind", "hit"))))
    both = F.array_sort(F.array_distinct(F.concat("strict_spans", plain.cast(SPAN))))
    return found.withColumn("personal_spans", both).drop("_proposed")


def span_list(spans: str) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redacted(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""

    def add(done: Column, span: Column) -> Column:
        piece = F.when(
            span["start"] >= done["at"],
            F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))),
        ).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), F.concat(done["parts"], piece).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(
        spans, start, add,
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, whole).otherwise(F.col(text))
