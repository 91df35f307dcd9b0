"""Keeping or rejecting documents by readable threshold rules learned from labels.

Statistics of every text are plain column expressions. A decision list is then
learned by sequential covering: each rule is a conjunction of thresholds, grown
one condition at a time, pruned on documents it has not seen, and the documents
it covers are set aside before the next rule. Spark counts labels per bin of
each statistic; only those counts reach the program that picks thresholds. The
outcome is one conditional column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.storage import stored

#: Words are runs of anything but the space and the control characters 9 to 13.
BREAKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5

#: What conditions may compare with a threshold, as SQL over the counts below.
MEASURES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "capitals_share": "try_divide(n_capitals, word_chars)",
    "mean_word_chars": "try_divide(word_chars, n_words)",
    "repeated_share": "try_divide(n_repeat_words, n_words)",
    "duplicate_lines_per_word": "try_divide(n_dup_lines, n_words)",
    "words": "double(n_words)",
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]


@dataclass(frozen=True)
class Condition:
    """``measure`` above (or else at most) ``threshold``."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value > self.threshold if self.above else value <= self.threshold


def with_text_counts(docs: DataFrame, text: str, carry: list[str]) -> DataFrame:
    """The columns ``carry`` of ``docs`` as one struct ``row`` beside the counts of its text.

    A null text counts as empty. ``n_repeat_words`` are the words in five-word
    windows that occur at least twice in the text, ``n_dup_lines`` the lines
    with a word that equal an earlier line.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.select(F.struct(*[f"`{name}`" for name in carry]).alias("row"), whole.alias("_text")).select(
        "row", "_text", lines.alias("_lines"), F.filter(F.split("_text", BREAKS), lambda word: word != "").alias("_words")
    )
    # The last few windows are shorter, each by another number of words, so they equal no other.
    windows = F.transform("_words", lambda word, i: F.xxhash64(word, *[F.get("_words", i + k) for k in range(1, WINDOW)]))
    counted = parts.select(
        "row",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.regexp_replace("_text", r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        windows.alias("_windows"),
    )
    placed = F.array_sort(F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    sorted_windows = counted.withColumn("_placed", F.when(repeats, placed))
    return sorted_windows.select("row", *COUNTS[:4], F.coalesce(_covered_words(), F.lit(0)).cast("long").alias("n_repeat_words"), "n_capitals")


def _covered_words() -> Column:
    """Words in the windows of ``_placed`` (sorted by content) that have an equal neighbour."""

    def start_if_repeated(x: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get("_placed", k - 1)["window"])
        after = F.get("_placed", k + 1)["window"]
        return F.when(x["window"].eqNullSafe(before) | x["window"].eqNullSafe(after), x["i"])

    starts = F.array_sort(F.filter(F.transform("_placed", start_if_repeated), lambda i: i.isNotNull()))
    begin = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        starts,
        begin,
        lambda done, i: F.struct((done["words"] + F.least(i - done["last"], F.lit(WINDOW))).alias("words"), i.alias("last")),
        lambda done: done["words"],
    )


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def with_measures(counted: DataFrame) -> DataFrame:
    """The measures of :data:`MEASURES` (0 where undefined) beside the counts."""
    return counted.select("*", *[F.coalesce(F.expr(sql), F.lit(0.0)).alias(name) for name, sql in MEASURES.items()])


def learn_rules(
    labelled: DataFrame, bins: int = 32, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.9, min_covered: int = 5
) -> list[list[Condition]]:
    """Rules that pick out bad documents, the most telling first.

    ``labelled`` has the columns of :data:`MEASURES`, ``bad`` (0 or 1) and
    ``part`` (0 to 2; part 2 is only for pruning). Without enough labels of
    both kinds the list is empty.
    """
    names = list(MEASURES)
    shares = [i / bins for i in range(1, bins)]
    row = labelled.agg(*[F.percentile_approx(name, F.array(*map(F.lit, shares)), 10_000).alias(name) for name in names]).first()
    cuts = {name: sorted(set(row[name] or [])) for name in names}
    rest, rules = labelled, []
    while len(rules) < max_rules:
        rule = _grow(rest.where("part < 2"), cuts, max_conditions)
        rule = _prune(rest.where("part = 2"), rule, min_precision, min_covered)
        if not rule:
            break
        rules.append(rule)
        rest = rest.where(~_all(rule))
    return rules


def _all(rule: list[Condition]) -> Column:
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of ``cuts`` are below ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], max_conditions: int) -> list[Condition]:
    """Add the condition with the largest gain in information until only bad documents are covered."""
    rule: list[Condition] = []
    while len(rule) < max_conditions:
        covered = rows.where(_all(rule))
        binned = [
            F.struct(F.lit(name).alias("name"), _bin(F.col(name), values).alias("bin"), F.col(name).alias("value"))
            for name, values in cuts.items()
            if values
        ]
        if not binned:
            break
        counts = covered.select("bad", F.explode(F.array(*binned)).alias("at")).groupBy("at.name", "at.bin").agg(
            F.count("*").alias("n"), F.sum("bad").alias("bad"), F.min("at.value").alias("least")
        )
        table: dict[str, dict[int, tuple[int, int, float]]] = {}
        for line in counts.collect():
            table.setdefault(line["name"], {})[line["bin"]] = (line["n"], line["bad"], line["least"])
        if not table:
            break
        total, bad = (sum(x) for x in list(zip(*next(iter(table.values())).values()))[:2])
        if bad in (0, total):
            break
        best = (0.0, None)
        for name in sorted(table):
            n = hits = 0
            for at, cut in enumerate(cuts[name]):
                more = table[name].get(at, (0, 0, 0))
                n, hits = n + more[0], hits + more[1]
                # Half-way to the next value seen, so that values between the two kinds are split fairly.
                following = [x[2] for i, x in table[name].items() if i > at]
                threshold = (cut + min(following)) / 2 if following else cut
                for above, size, found in ((False, n, hits), (True, total - n, bad - hits)):
                    if found:
                        gain = found * (log2(found / size) - log2(bad / total))
                        best = max(best, (gain, Condition(name, above, threshold)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def _prune(rows: DataFrame, rule: list[Condition], min_precision: float, min_covered: int) -> list[Condition]:
    """The shortest beginning of the rule that is the most precise on unseen rows; none if it isn't precise."""
    if not rule:
        return []
    counts = []
    for end in range(1, len(rule) + 1):
        hit = _all(rule[:end])
        counts += [F.count_if(hit).alias(f"n{end}"), F.coalesce(F.sum(F.when(hit, F.col("bad"))), F.lit(0)).alias(f"bad{end}")]
    seen = rows.agg(*counts).first()
    scores = [(seen[f"bad{end}"] + 1) / (seen[f"n{end}"] + 2) for end in range(1, len(rule) + 1)]
    end = max(range(len(rule)), key=lambda i: (scores[i], -i)) + 1
    n, bad = seen[f"n{end}"], seen[f"bad{end}"]
    return rule[:end] if n >= min_covered and bad >= min_precision * n else []


def verdict(rules: list[list[Condition]]) -> Column:
    """True for documents to keep: the first rule that holds rejects."""
    if not rules:
        return F.lit(True)
    column = F.when(_all(rules[0]), False)
    for rule in rules[1:]:
        column = column.when(_all(rule), False)
    return column.otherwise(True)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Counts and the decision ``kept`` for each row of ``docs``, the row itself in ``row``.

    ``carry`` names the columns that ``row`` holds, all by default and ``doc_id``
    at least. ``labels`` (``doc_id``, ``quality`` 1 or 0) may cover any part of
    the documents; rows without a label or id teach nothing. Repeated rows are
    judged alike, each on its own. Empty texts fail for their length.
    """
    # Stored first: a filter on the counts would otherwise be moved into them and evaluate them again and again.
    counted = stored(with_text_counts(docs, text, carry or docs.columns), "text-counts")
    measured = with_measures(counted)
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
    passed = measured.where(~base_failed()).select(F.col(f"row.`{doc_id}`").alias("doc_id"), *MEASURES)
    teaching = passed.join(known, "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(3)))
    rules = learn_rules(stored(teaching, "labelled-measures"))
    return measured.select("row", *COUNTS, base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept"))


def documents_by_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and keep-or-reject decision of every document, by rules learned from the quality labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    judged = apply_quality_rules(docs, spark.read.parquet(f"{root}/labels.parquet"), carry=["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
