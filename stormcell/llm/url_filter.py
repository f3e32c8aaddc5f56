"""URL filtering with a list of host and path rules, falling back to mined association rules.

FP-growth finds frequent itemsets of tokens in the labelled URLs. An itemset that predicts a verdict with enough
confidence becomes a rule, unless a shorter rule has at least the same confidence. An inverted index keys each
rule by its rarest token, so each URL is compared only with candidate rules that could match it.

Mining uses all frequent tokens of every URL. Since n frequently co-occurring tokens yield 2^n frequent itemsets,
tokens that occur in exactly the same URLs are collapsed into one item. If long baskets are still frequent, the
same rules are mined level-wise, pruning itemsets that cannot improve on the confidence of a subset.

Edge cases: a null URL, or one without ``://``, has an empty host and path and no tokens, and is allowed. Labelled
URLs are deduplicated, and ``block`` takes precedence for both conflicting labels and tied rules. Null labels and
null rules are ignored; without labels, no rules are mined. Each input row produces exactly one output row.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormcell.llm.columns import (
    ascii_lower,
    indices,
    let,
    null_to_empty,
    packed,
    unpacked,
)
from stormcell.operators.joins import SkewAwareLookup
from stormcell.workspace import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
MIN_SUPPORT = 0.002
MIN_URLS = 10
MIN_CONFIDENCE = 0.8
# FP-growth enumerates every frequent itemset, so it is used only when none can exceed this size.
FP_GROWTH_ITEMS = 10
MINED_RULES_SCHEMA = "tokens array<string>, verdict string, confidence double, support double, rarest string"


def extract_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    return F.regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct alphabetic tokens in the host, path and query, each prefixed with its URL part."""

    def tokenize_part(group: int, part: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(F.regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, group)),
            F.lit(r"\p{L}+"),
            0,
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(
        F.concat(
            *(tokenize_part(*part) for part in enumerate(("host", "path", "query"), 1))
        )
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_urls: int = MIN_URLS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules (``MINED_RULES_SCHEMA``) from all rows of ``labelled`` (``url``, ``verdict``).

    A rule must be supported by at least a ``min_support`` fraction of the URLs and by at least ``min_urls`` URLs.
    Support and confidence are computed over all labelled URLs and all their tokens.
    """
    urls, url_metrics = materialize_with_metrics(
        labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(null_to_empty("url").alias("url"))
        .agg(F.max("verdict").alias("verdict")),
        "labelled-urls",
        n_urls="count(1)",
    )
    min_count = max(min_support * url_metrics["n_urls"], min_urls)
    if url_metrics["n_urls"] < min_count:
        return urls.limit(0).select(
            F.inline(F.array().cast(f"array<struct<{MINED_RULES_SCHEMA}>>"))
        )

    occurrences = urls.select(
        "url", "verdict", F.explode(tokenize_url(F.col("url"))).alias("token")
    )
    frequent_tokens = SkewAwareLookup(
        _find_frequent_tokens(occurrences, min_count),
        ["token"],
        "url-tokens",
        "48 + octet_length(token || item)",
    )
    items = frequent_tokens.join(occurrences, ["url"]).filter("token = item")
    baskets, basket_metrics = materialize_with_metrics(
        items.groupBy("url", "verdict")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .drop("url"),
        "baskets",
        n_baskets="count(1)",
        n_long=f"count_if(size(items) > {FP_GROWTH_ITEMS})",
    )
    if basket_metrics["n_long"] < min_count:
        rules = _mine_rules_fp_growth(
            baskets, basket_metrics["n_baskets"], min_count, min_confidence
        )
    else:
        rules = _mine_rules_levelwise(baskets, min_count, min_confidence)
    return _expand_rules(rules, frequent_tokens.table).select(
        F.sort_array("chosen.token").alias("tokens"),
        "verdict",
        "confidence",
        (F.col("n_for") / url_metrics["n_urls"]).alias("support"),
        F.array_min("chosen")["token"].alias("rarest"),
    )


def _find_frequent_tokens(occurrences: DataFrame, min_count: float) -> DataFrame:
    """Return each frequent ``token`` with its ``n_urls`` and canonical ``item``.

    The item is the smallest token that occurs in the same set of URLs. Sets are compared by a 128-bit hash.
    """
    digest = F.sha2("url", 256)
    url_set_hash = F.array(
        *(F.bit_xor(F.xxhash64(F.substring(digest, start, 32))) for start in (1, 33))
    )
    token_counts = occurrences.groupBy("token").agg(
        F.count("*").alias("n_urls"), url_set_hash.alias("url_set")
    )
    item_expr = "min(token) OVER (PARTITION BY n_urls, url_set) AS item"
    return token_counts.filter(F.col("n_urls") >= min_count).selectExpr(
        "token", "n_urls", item_expr
    )


def _expand_rules(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its items' equivalent tokens, in the ``chosen`` column.

    This is needed because an unseen URL may contain any one of the tokens that were collapsed into an item.
    """
    equivalent_tokens = frequent_tokens.groupBy("item").agg(
        F.collect_list(F.struct("n_urls", "token")).alias("twins")
    )
    equivalent_tokens = SkewAwareLookup(
        equivalent_tokens,
        ["item"],
        "url-items",
        "48 * size(twins) + octet_length(array_join(twins.token, ''))",
    )
    by_item = equivalent_tokens.join(
        rules.withColumn("item", F.explode("tokens")), ["tokens"]
    )
    combinations = F.expr(
        "aggregate(options, array(slice(options[0], 1, 0)), (begun, twins) ->"
        " flatten(transform(begun, chosen -> transform(twins, twin -> concat(chosen, array(twin))))))"
    )
    options = by_item.groupBy(*rules.columns).agg(
        F.collect_list("twins").alias("options")
    )
    return options.withColumn("chosen", F.explode(combinations))


def _mine_rules_fp_growth(
    baskets: DataFrame, n_baskets: int, min_count: float, min_confidence: float
) -> DataFrame:
    """Mine item-level rules with FP-growth: ``tokens``, ``verdict``, ``confidence`` and support count ``n_for``."""
    model = FPGrowth(
        minSupport=min((min_count - 1e-6) / max(n_baskets, 1), 1.0),
        minConfidence=min_confidence,
    )
    model = model.fit(
        baskets.select(F.array_append("items", F.col("verdict")).alias("items"))
    )
    rules = model.associationRules.filter(
        F.col("consequent")[0].isin(ALLOW, BLOCK)
    ).select(
        F.sort_array("antecedent").alias("tokens"),
        F.col("consequent")[0].alias("verdict"),
        "confidence",
        F.round(F.col("support") * n_baskets).alias("n_for"),
    )
    return _drop_redundant_rules(materialize(rules, "rules"))


def _mine_rules_levelwise(
    baskets: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    """Mine the same rules as :func:`_mine_rules_fp_growth` by extending itemsets one item at a time.

    An itemset is extended only if it has counterexamples and each of its items eliminates some. Otherwise, any
    superset could drop an item without losing confidence.
    """
    # Per distinct basket, the itemsets that can still be extended: the prefix ``stem`` plus one of ``endings``.
    frontier = baskets.groupBy("verdict", "items").agg(F.count("*").alias("n_urls"))
    frontier = frontier.selectExpr(
        "monotonically_increasing_id() AS basket",
        "verdict",
        "n_urls",
        "slice(items, 1, 0) AS stem",
        "items AS endings",
    )
    frontier = materialize(frontier, "baskets")
    candidates = frontier.select(
        "basket", "verdict", "n_urls", "stem", F.explode("endings").alias("ending")
    )
    rules, previous_level = None, None
    while True:
        candidates = candidates.withColumn(
            "tokens", F.array_append("stem", F.col("ending"))
        )
        level, metrics = materialize_with_metrics(
            _find_frequent_itemsets(candidates, previous_level, min_count),
            "level",
            n_open="count_if(n_against > 0)",
        )
        confident_rules = level.filter(
            F.col("is_surer") & (F.col("confidence") >= min_confidence)
        )
        rules = confident_rules if rules is None else rules.unionByName(confident_rules)
        if metrics["n_open"] < 2:
            return rules.select("tokens", "verdict", "confidence", "n_for")
        previous_level = level.filter("n_against > 0")
        # Keep an itemset's baskets for both verdicts, since those with the opposite verdict are its counterexamples.
        row_bytes = "96 + 2 * octet_length(array_join(tokens, ' '))"
        extendable = SkewAwareLookup(
            previous_level.select("tokens").distinct(),
            ["tokens"],
            "combinations",
            row_bytes,
        )
        frontier = extendable.join(candidates, ["basket"]).groupBy(
            "basket", "verdict", "n_urls", "stem"
        )
        frontier = frontier.agg(
            F.sort_array(F.collect_list("ending")).alias("endings")
        ).filter("size(endings) > 1")
        candidates = materialize(frontier, "baskets").selectExpr(
            "*", "posexplode(endings) AS (place, item)"
        )
        extension_expr = "explode(slice(endings, place + 2, size(endings))) AS ending"
        candidates = candidates.selectExpr(
            "basket",
            "verdict",
            "n_urls",
            "array_append(stem, item) AS stem",
            extension_expr,
        )


def _find_frequent_itemsets(
    candidates: DataFrame, previous_level: DataFrame | None, min_count: float
) -> DataFrame:
    """Return frequent itemsets per verdict with fewer counterexamples than each subset in ``previous_level``."""
    counts = [
        F.expr(f"sum(if(verdict = '{verdict}', n_urls, 0)) AS n_{verdict}")
        for verdict in (ALLOW, BLOCK)
    ]
    unpivot_expr = f"stack(2, '{ALLOW}', n_allow, n_block, '{BLOCK}', n_block, n_allow) AS (verdict, n_for, n_against)"
    level = (
        candidates.groupBy("tokens")
        .agg(*counts)
        .selectExpr("tokens", unpivot_expr)
        .filter(F.col("n_for") >= min_count)
    )
    level = level.withColumn("confidence", F.expr("n_for / (n_for + n_against)"))
    if previous_level is None:
        return level.withColumn("is_surer", F.lit(True))
    previous_level = previous_level.selectExpr(
        "tokens AS shortened",
        "verdict",
        "n_against AS against",
        "confidence AS sureness",
    )
    compared = level.withColumn("shortened", _explode_immediate_subsets()).join(
        previous_level, ["shortened", "verdict"]
    )
    compared = compared.groupBy(*level.columns).agg(
        F.expr("count_if(n_against < against) AS n_needed"),
        F.expr("every(confidence > sureness) AS is_surer"),
    )
    return compared.filter("n_needed = size(tokens)").drop("n_needed")


def _explode_immediate_subsets() -> Column:
    return F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules for which removing one token gives a rule with equal or higher confidence."""
    subset_rules = rules.selectExpr(
        "tokens AS shortened", "verdict", "confidence AS shorter_confidence"
    )
    redundant = rules.withColumn("shortened", _explode_immediate_subsets()).join(
        subset_rules, ["shortened", "verdict"]
    )
    redundant = redundant.filter("shorter_confidence >= confidence").select(
        "tokens", "verdict"
    )
    return rules.join(redundant, ["tokens", "verdict"], "left_anti")


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and the ``verdict`` to ``pages`` (``page_id``, ``url``).

    ``listed_rules`` has ``host``, ``path`` and ``verdict``. A listed rule matches its host and all subdomains by path
    prefix, and the longest match takes precedence. If none matches, ``rule`` is null and the verdict comes from the
    highest-confidence rule in ``mined_rules`` whose tokens all occur in the URL. ``mined_rule`` and ``confidence``
    report that rule even when a listed rule overrides it. Unmatched URLs are allowed.
    """
    urls = materialize(
        pages.select(null_to_empty("url").alias("url")).distinct(), "urls"
    )
    matches = _match_listed_rules(urls, listed_rules).unionByName(
        _match_mined_rules(urls, mined_rules), allowMissingColumns=True
    )
    best_matches = matches.groupBy("url").agg(
        F.max("listed").alias("listed"), F.max("mined").alias("mined")
    )
    packed_pages = packed(pages, url=null_to_empty("url"), salt=F.xxhash64("page_id"))
    return unpacked(
        SkewAwareLookup(
            best_matches, ["url"], "verdicts", "192 + octet_length(url)"
        ).join(packed_pages, ["salt"], "left"),
        host=extract_host(F.col("url")),
        path=extract_path(F.col("url")),
        rule=F.col("listed.rule"),
        verdict=F.coalesce("listed.verdict", "mined.verdict", F.lit(ALLOW)),
        mined_rule=F.array_join("mined.tokens", " "),
        confidence=F.col("mined.confidence"),
    )


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    rules = listed_rules.select(
        ascii_lower(F.col("host")).alias("domain"), "path", "verdict"
    ).dropna()
    rules = SkewAwareLookup(
        rules, ["domain"], "listed-rules", "48 + octet_length(domain || path)"
    )
    max_depth = rules.table.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 0

    def build_domain_suffixes(labels: Column) -> Column:
        depths = indices(F.least(F.size(labels), F.lit(max_depth)))
        return F.transform(
            depths, lambda n: F.array_join(F.slice(labels, -n - 1, n + 1), ".")
        )

    by_domain = urls.select(
        "url",
        F.explode(
            let(F.split(extract_host(F.col("url")), r"\."), build_domain_suffixes)
        ).alias("domain"),
    )
    matches = rules.join(by_domain, ["url"]).filter(
        extract_path(F.col("url")).startswith(F.col("path"))
    )
    rule = F.concat("domain", "path")
    return matches.select(
        "url", F.struct(F.length(rule), "verdict", rule.alias("rule")).alias("listed")
    )


def _match_mined_rules(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    index = SkewAwareLookup(
        mined_rules,
        ["rarest"],
        "rule-index",
        "96 + 2 * octet_length(array_join(tokens, ' '))",
    )
    tokenized = urls.select(
        "url", F.explode(F.array(tokenize_url(F.col("url")))).alias("own_tokens")
    )
    candidates = index.join(
        tokenized.withColumn("rarest", F.explode("own_tokens")), ["url"]
    )
    matches = candidates.filter(
        "forall(tokens, token -> array_contains(own_tokens, token))"
    )
    return matches.select(
        "url", F.struct("confidence", "support", "verdict", "tokens").alias("mined")
    )
