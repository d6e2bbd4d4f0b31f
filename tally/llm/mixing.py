"""Document rates that mix domains to target weights.

Domains are soft: a naive Bayes classifier, learned from a labelled table, gives
each document a probability for every domain.  Projected gradient descent then
finds a non-negative rate per document, starting from one copy each, such that
the expected tokens of every domain meet their target.

All of it is Spark SQL; the driver sees the classifier's terms and, per step,
one total per domain.
"""

from __future__ import annotations

import logging
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.session import materialize
from tally.sources.tables import TASK_ROWS

logger = logging.getLogger("tally.mixing")

# A term that every text has.
ANY = "any text"
MIN_DOCS = 15
# So many labelled texts of a domain must hold a term for it to set the domain apart.
MIN_OWN = 5
# How far, in log-odds, a term must set a domain apart; less happens by chance.
MIN_APART = 2.5
MAX_TERMS = 4000
# Gradient steps taken from one pass over the documents.
STEPS = 4096
# So many passes that bring the totals no closer show that the targets can't be met.
STALLED = 5
# The largest miss, as a part of all tokens, that ends the search.
TOLERANCE = 1e-4


def with_terms(docs: DataFrame) -> DataFrame:
    """Replace column ``text`` by ``n_tokens``, its number of letter runs, and
    ``terms``, what the classifier sees: the distinct words, the shapes of tokens
    with letters and digits left out, and how much the words vary."""
    split = docs.withColumns({
        "words": F.split(F.lower("text"), r"[^\p{L}]+"),
        "shapes": F.array_distinct(F.split(F.regexp_replace("text", r"[\p{L}\p{N}]+", "_"), r"\s+"))})
    split = split.withColumn("distinct", F.array_distinct("words"))
    variety = F.floor(10 * F.size("distinct") / F.size("words")).cast("string")
    blank = F.when(F.element_at("words", 1) == "", 1).otherwise(0) + F.when(
        (F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)
    shaped = F.transform("shapes", lambda s: F.concat(F.lit("shape "), s))
    return split.select(
        *[c for c in docs.columns if c != "text"], (F.size("words") - blank).cast("long").alias("n_tokens"),
        F.concat("distinct", shaped, F.array(F.concat(F.lit("variety "), variety), F.lit(ANY))).alias("terms"))


def unfolded_terms() -> Column:
    """One row per term.  No text is without terms, and the outer form keeps Spark
    from testing that first, which would split every text once more, even those
    that a join leaves out."""
    return F.explode_outer("terms").alias("term")


def fit_domains(docs: DataFrame, domain: str = "domain", text: str = "text") -> tuple[dict[str, float], dict]:
    """Learn from labelled rows what domain_posteriors needs: per domain the
    log-odds of a text with none of the kept terms, and what each term adds.

    A term counts once per document.  Only the terms that set a domain apart the
    most are kept, at most MAX_TERMS, each found in MIN_DOCS documents or more and
    in MIN_OWN of the domain.  A term's share in a domain leans towards its share in
    all texts, so a domain with few labelled texts differs by what it holds alone.
    """
    rows = with_terms(docs.filter(F.col(domain).isNotNull()).select(
        F.col(domain).alias("domain"), F.coalesce(F.col(text), F.lit("")).alias("text")))
    sizes = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().orderBy("domain").collect()}
    total = sum(sizes.values())
    counts = rows.select("domain", unfolded_terms()).groupBy("term").agg(
        F.count("*").alias("all"),
        *[F.count_if(F.col("domain") == d).alias(f"in{i}") for i, d in enumerate(sizes)])
    overall = (F.col("all") + 1) / (total + 2)
    inside = [(F.col(f"in{i}") + 2 * overall) / (n + 2) for i, n in enumerate(sizes.values())]
    outside = [(F.col("all") - F.col(f"in{i}") + 1) / (total - n + 1) for i, n in enumerate(sizes.values())]
    apart = F.array_max(F.array(*[F.when(F.col(f"in{i}") >= MIN_OWN, F.log(a / b))
                                  for i, (a, b) in enumerate(zip(inside, outside))]))
    found = counts.filter((F.col("all") >= MIN_DOCS) & (F.col("term") != ANY)).select(
        "term", F.array(*inside).alias("shares"),
        apart.alias("apart"), (F.col("all") * apart).alias("use"))
    kept = (found.filter(F.col("apart") > MIN_APART).orderBy(F.desc("use"), "term").limit(MAX_TERMS).collect()
            if sizes else [])
    bare = {d: log(n / total) + sum(log(1 - r.shares[i]) for r in kept) for i, (d, n) in enumerate(sizes.items())}
    return bare, {r.term: [log(p / (1 - p)) for p in r.shares] for r in kept}


def domain_posteriors(docs: DataFrame, bare: dict[str, float], weights: dict[str, list[float]]) -> DataFrame:
    """Rows (key, n_tokens, domains) for rows (key, text): ``domains`` holds the
    probability of each domain, in the order of ``bare``.

    The terms of all texts meet the weights in a broadcast join, for there are at
    most MAX_TERMS of those, and each task adds up its own texts' matches.
    """
    size = len(bare)
    table = docs.sparkSession.createDataFrame(
        [(ANY, list(bare.values()))] + list(weights.items()), "term string, weights array<double>")
    found = (with_terms(docs.withColumn("row", F.monotonically_increasing_id()))
             .select("row", "key", "n_tokens", unfolded_terms())
             .join(F.broadcast(table), "term").groupBy("row", "key", "n_tokens")
             .agg(F.count("*"), *[F.sum(F.get("weights", F.lit(i))).alias(f"odds{i}") for i in range(size)]))
    odds = [F.col(f"odds{i}") for i in range(size)]
    top = F.array_max(F.array(*odds))
    parts = [F.exp(o - top) for o in odds]
    return found.select("key", "n_tokens", F.array(*[p / reduce(Column.__add__, parts) for p in parts])
                        .cast("array<double>").alias("domains"))


def solve_rates(rows: DataFrame, shares: list[float]) -> tuple[DataFrame, list[float]]:
    """Add ``rate`` to rows (n_tokens, domains), ``domains`` being posteriors.
    Also returns how far each domain stays from its target, as a part of its
    target: 0 if it is met, 1 if nothing is there, negative if there is too much.

    The domain with the largest share keeps all its tokens and sets the scale.  A
    domain that no document belongs to more likely than not can't supply its
    share and keeps what it has.  Each domain's squared miss is divided by the
    tokens it has; as posteriors add up to one, a gradient step of length one
    then never overshoots.  A document's step is per token, so equal posteriors
    get equal rates.

    Steps add up before rates below zero are cut off, so the rates found are the
    closest to one copy each.  One pass over the documents adds up how steps move
    the totals as long as the same rates stay above zero, so many steps are taken
    from it at once.  If they lead too far, shorter ones are tried; as the problem
    is convex, few passes are enough whatever the texts.
    """
    n, size = F.col("n_tokens").cast("double"), len(shares)
    part = [F.get("domains", F.lit(i)) for i in range(size)]
    found = rows.agg(*[F.coalesce(F.sum(n * p), F.lit(0.0)) for p in part],
                     *[F.coalesce(F.sum(F.when(p > 0.5, n)), F.lit(0.0)) for p in part],
                     F.count("*")).first() if size else []
    held, own = found[:size], found[size:-1]
    main = max(range(size), key=lambda i: shares[i], default=0)
    if not size or not held[main] or not shares[main]:
        return rows.withColumn("rate", F.lit(1.0)), [float(s > 0) for s in shares]
    asked = [s * held[main] / shares[main] for s in shares]
    target = [t if o or not t else h for t, o, h in zip(asked, own, held)]
    # The rows are short and read in every pass, which many small tasks would slow down.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    rows = rows.coalesce(max(cores, -(-found[-1] // TASK_ROWS)))
    taken, change, before = [0.0] * size, [0.0] * size, None
    least, turn, improved = float("inf"), 0, 0
    while True:
        tried = [a + b for a, b in zip(taken, change)]
        rate = F.greatest(F.lit(0.0), F.lit(1.0) - reduce(Column.__add__, [p * F.lit(c) for p, c in zip(part, tried)]))
        kept = F.col("rate")
        sums = [x or 0.0 for x in rows.withColumn("rate", rate).agg(
            *[F.sum(kept * n * p) for p in part],
            *[F.sum(F.when(kept > 0, n * p * q)) for p in part for q in part], F.sum(kept * kept * n)).first()]
        now, moves = sums[:size], [sums[size * (i + 1):size * (i + 2)] for i in range(size)]
        over = [a - t for a, t in zip(now, target)]
        miss = max(map(abs, over))
        if miss < 0.99 * least:
            improved = turn
        if miss < least:
            least, best, reached = miss, rate, now
        if miss < TOLERANCE * sum(target) or turn - improved >= STALLED:
            break
        # What the steps bring down; its slope is ``over``.
        height = sums[-1] / 2 + sum(c * t for c, t in zip(tried, target))
        if before is None or height <= before[0] - 1e-4 * sum(c * o for c, o in zip(change, before[1])):
            taken, before, change = tried, (height, over), [0.0] * size
            for _ in range(STEPS):
                step = [o / h if h else 0.0 for o, h in zip(over, held)]
                change = [c + x for c, x in zip(change, step)]
                over = [o - sum(x * m[i] for x, m in zip(step, moves)) for i, o in enumerate(over)]
        else:
            change = [c / 4 for c in change]
        turn += 1
    near = TOLERANCE * sum(asked)
    return rows.withColumn("rate", best), [(t - a) / t if t and abs(t - a) > near else 0.0
                                           for a, t in zip(reached, asked)]


def mixing_rates(docs: DataFrame, labelled: DataFrame, shares: dict[str, float], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Rows (key, n_tokens, domains, rate, missing), one per row of ``docs``.

    ``labelled`` holds texts with their ``domain``; ``shares`` maps domains to
    their part of all tokens, and domains it lacks get none.  ``domains`` maps
    each domain to the document's probability.  Null texts have no tokens and the
    rate that a text without terms earns.  Without labelled texts every rate is 1.

    ``missing``, the same in every row, tells which domains can't supply their
    share: it maps them to the part of it that is missing.
    """
    bare, weights = fit_domains(labelled, text=text)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = materialize(domain_posteriors(rows, bare, weights))
    rated, missed = solve_rates(rows, [shares.get(d, 0.0) for d in bare])
    missing = {d: 1.0 for d, s in shares.items() if s and d not in bare} | {d: m for d, m in zip(bare, missed) if m}
    if missing:
        logger.warning("domains that can't supply their share, and the part missing: %s", missing)
    names = F.lit(list(bare)) if bare else F.array().cast("array<string>")
    return rated.select(F.col("key").alias(key), "n_tokens",
                        F.map_from_arrays(names, F.col("domains").cast("array<double>")).alias("domains"), "rate",
                        F.map_from_arrays(F.array(*map(F.lit, missing)).cast("array<string>"),
                                          F.array(*map(F.lit, missing.values())).cast("array<double>")).alias("missing"))


def copies(rate: Column, key: str, seed: int = 11) -> Column:
    """How often a document with ``rate`` is taken: the rate, rounded up or down
    at random so that it is met on average; the same key always rounds alike."""
    uniform = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / float(1 << 40)
    return F.floor(rate + uniform).cast("int")
