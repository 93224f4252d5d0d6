"""Allow or block URLs by rule, falling back to a classifier over the words in the host and path.

Names such as ``cheappillsonline`` are segmented into words by Viterbi search under a unigram model of the
corpus, then scored with multinomial naive Bayes. Both models are fitted with Spark aggregations over all rows.
The unigram model remains a full-vocabulary DataFrame that is joined to candidate substrings. Naive Bayes
has a weight for every token; the weights are broadcast if small enough and joined otherwise.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from ledgerline.functions.columns import evaluate_once, coalesce_zero
from ledgerline.llm.pretokens import BoundedCache
from ledgerline.llm.rows import (
    named,
    unique_column_name,
    checkpoint_with_cleanup,
    text_digest,
    with_struct_fields,
    with_lookup,
)
from ledgerline.llm.tasks import apply_batched_udf, cache_per_worker
from ledgerline.operators.skew import is_broadcastable, join_salted

ALLOW, BLOCK = "allow", "block"

# Per-word scores, as an in-memory mapping or a two-column (word, score) DataFrame of any size.
type Scores = Mapping[str, float] | DataFrame

# Words that mark a site as gambling, adult, pharmacy spam, advertising, or fraud and piracy.
BLOCKLIST_WORDS = (
    *(
        "bets",
        "betting",
        "casino",
        "gambling",
        "jackpot",
        "lottery",
        "poker",
        "roulette",
        "slots",
    ),
    *("adult", "erotic", "escort", "nude", "porn", "sex", "xxx"),
    *("cialis", "pills", "steroids", "viagra"),
    *("ads", "adserver", "clickbait", "popunder", "spam"),
    *("keygen", "malware", "phishing", "torrent", "warez"),
)

_MAX_WORD_LENGTH = 24
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Log-probabilities: the base and per-letter penalties for unknown words, and the floor for blocklist words.
_UNKNOWN_WORD = math.log(1e-7)
_UNKNOWN_LETTER = math.log(1 / 20)
_LISTED_WORD = math.log(1e-5)


class Rule(NamedTuple):
    """An allow or block rule that matches a lowercase host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Unigram log-probabilities for segmentation, plus the naive Bayes prior and weights as log-odds of blocking."""

    words: Scores
    prior: float
    weights: Scores


def url_host(url: Column) -> Column:
    """Extract the host after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z; empty if absent."""
    return translate(_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))


def fit_word_scores(
    pages: DataFrame,
    blocklist: Iterable[str] = BLOCKLIST_WORDS,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``(word, score)`` with the log-probability of every corpus word and blocklist word.

    Corpus words come from the tag-stripped HTML and from URL words adjacent to a hyphen.
    """
    page_text = regexp_replace(named(html_col), "<[^<>]*+>", " ")
    hyphenated = regexp_extract_all(
        named(url_col), lit(r"(?<=-)\p{L}++|(?<!\p{L})\p{L}++(?=-)"), 0
    )
    raw_words = pages.select(
        explode(split(concat_ws(" ", page_text, hyphenated), r"\P{L}+")).alias("word")
    )
    valid_words = raw_words.filter(length("word").between(1, _MAX_WORD_LENGTH))
    occurrences = valid_words.select(lower("word").alias("word"), lit(1).alias("count"))
    blocklist_array = lit(list(blocklist)).cast("array<string>")
    zero_counts = pages.sparkSession.range(1, numPartitions=1).select(
        explode(blocklist_array), lit(0)
    )
    counts = checkpoint_with_cleanup(
        occurrences.union(zero_counts)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    total = counts.agg(F.sum("count")).first()[0] or 1
    min_score = when(array_contains(blocklist_array, col("word")), _LISTED_WORD)
    return counts.select(
        "word", greatest(log(col("count") / total), min_score).alias("score")
    )


def segment_words(letters: str, words: Mapping[str, float]) -> list[str]:
    """Return the most probable segmentation of a letter run. Unknown words are penalized by length."""
    best = [(0.0, 0)]
    for end in range(1, len(letters) + 1):
        best.append(
            max(
                (best[start][0] + _log_probability(letters[start:end], words), start)
                for start in range(max(0, end - _MAX_WORD_LENGTH), end)
            )
        )
    segments, end = [], len(letters)
    while end:
        start = best[end][1]
        segments.append(letters[start:end])
        end = start
    return segments[::-1]


def _log_probability(word: str, words: Mapping[str, float]) -> float:
    return words.get(word, _UNKNOWN_WORD + _UNKNOWN_LETTER * len(word))


def _extract_letter_runs(host: str, path: str) -> list[str]:
    """Return the host's letter runs followed by the path's. Path runs are prefixed with a slash."""
    return _LETTERS_PATTERN.findall(host.lower()) + [
        f"/{run}" for run in _LETTERS_PATTERN.findall(unquote(path).lower())
    ]


def _split_run(run: str, words: Mapping[str, float]) -> list[str]:
    _, prefix, letters = run.rpartition("/")
    return [prefix + word for word in segment_words(letters, words)]


def _substrings(run: str) -> list[str]:
    """Return the distinct substrings that ``segment_words`` looks up for a run."""
    letters = run.removeprefix("/")
    spans = (
        (start, end)
        for end in range(1, len(letters) + 1)
        for start in range(max(0, end - _MAX_WORD_LENGTH), end)
    )
    return list(dict.fromkeys(letters[start:end] for start, end in spans))


def _split_runs(runs: DataFrame, words: DataFrame) -> DataFrame:
    """Segment each distinct run and return a checkpointed ``(run, split)`` DataFrame.

    Substring rows are keyed by digest to avoid repeating the full run on each one.
    """
    distinct_runs = checkpoint_with_cleanup(runs.select("run").distinct()).withColumn(
        "digest", text_digest("run")
    )
    candidates = distinct_runs.select(
        "digest",
        explode(apply_batched_udf(_substrings, "array<string>", "run")).alias("word"),
    )
    matched = join_salted(candidates, words.toDF("word", "score"), ["word"], "inner")
    scores = matched.groupBy("digest").agg(
        map_from_entries(collect_list(struct("word", "score"))).alias("scores")
    )
    segments = apply_batched_udf(
        lambda run, scores: _split_run(run, dict(scores or ())),
        "array<string>",
        "run",
        "scores",
    )
    return checkpoint_with_cleanup(
        distinct_runs.join(scores, "digest", "left").select(
            "run", segments.alias("split")
        )
    )


def _collect_as_dict(pairs: DataFrame) -> dict:
    return dict(zip(*pairs.toArrow().to_pydict().values()))


def _with_lookup_values(
    pages: DataFrame, url_col: str, items: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Look up URL-derived ``items`` in an ``(item, value)`` table and add the matches, in order, as ``output_col``."""
    exploded = pages.select(
        text_digest(url_col).alias("digest"),
        posexplode(items).alias("position", "item"),
    )
    matched = join_salted(
        checkpoint_with_cleanup(exploded.distinct()),
        lookup.toDF("item", "value"),
        ["item"],
        "inner",
    )
    values_by_url = matched.groupBy("digest").agg(
        sort_array(collect_list(struct("position", "value")))["value"]
    )
    return with_lookup(
        pages,
        text_digest(url_col),
        values_by_url,
        lambda values: struct(coalesce(values, array()).alias(output_col)),
        join_salted,
    )


def _with_tokens(
    pages: DataFrame, words: Scores, url_col: str, output_col: str
) -> DataFrame:
    url_parts = url_host(named(url_col)), url_path(named(url_col))
    if isinstance(words, DataFrame):
        runs = apply_batched_udf(_extract_letter_runs, "array<string>", *url_parts)
        run_splits = _split_runs(pages.select(explode(runs).alias("run")), words)
        if not is_broadcastable(run_splits):
            return _with_lookup_values(
                pages, url_col, runs, run_splits, output_col
            ).withColumn(output_col, flatten(output_col))
        build_lookup = partial(dict, _collect_as_dict(run_splits))
    else:
        build_lookup = partial(BoundedCache, partial(_split_run, words=words))
    get_splits = cache_per_worker(pages.sparkSession, build_lookup)

    def tokenize(host: str, path: str) -> list[str]:
        return [
            word
            for run in _extract_letter_runs(host, path)
            for word in get_splits()[run]
        ]

    return pages.withColumn(
        output_col,
        evaluate_once(apply_batched_udf(tokenize, "array<string>", *url_parts)),
    )


def segment_urls(pages: DataFrame, words: Scores, url_col: str = "url") -> DataFrame:
    """Add ``tokens``: each URL's host words, followed by its slash-prefixed path words.

    When ``words`` is a DataFrame, each distinct letter run is segmented once. The results are broadcast
    if small enough and joined otherwise.
    """
    return _with_tokens(pages, words, url_col, "tokens")


def host_contains_any(blocklist: Iterable[str] = BLOCKLIST_WORDS) -> Column:
    """Return a weak label: whether the host's ``tokens`` include a blocklist word."""
    return arrays_overlap("tokens", lit(list(blocklist)).cast("array<string>"))


def fit_url_model(
    examples: DataFrame, block_label: Column, words: Scores, url_col: str = "url"
) -> UrlModel:
    """Fit naive Bayes with add-one smoothing over all tokens in the examples.

    ``block_label`` labels the examples and may reference ``tokens``. Rows with a null label or no tokens
    are excluded. Unless both classes are present, the model scores every URL 0, which allows it.
    """
    labelled = segment_urls(examples, words, url_col).select(
        block_label.alias("blocked"), "tokens"
    )
    is_blocked = col("blocked")
    is_first_token = col("position") == 0
    counts = checkpoint_with_cleanup(
        labelled.filter(is_blocked.isNotNull())
        .select("blocked", posexplode("tokens").alias("position", "token"))
        .groupBy("token")
        .agg(
            count_if(is_blocked).alias("bad"),
            count_if(~is_blocked).alias("good"),
            count_if(is_first_token & is_blocked).alias("bad_urls"),
            count_if(is_first_token & ~is_blocked).alias("good_urls"),
        )
    )
    sums = (
        coalesce_zero(F.sum(name)) for name in ("bad", "good", "bad_urls", "good_urls")
    )
    vocab_size, blocked_tokens, allowed_tokens, blocked_urls, allowed_urls = counts.agg(
        count("*"), *sums
    ).first()
    if not blocked_urls or not allowed_urls:
        return UrlModel(words, 0.0, {})

    scale = (allowed_tokens + vocab_size) / (blocked_tokens + vocab_size)
    weights = counts.select(
        "token", log(scale * (col("bad") + 1) / (col("good") + 1)).alias("weight")
    )
    return UrlModel(
        words,
        math.log(blocked_urls / allowed_urls),
        _collect_as_dict(weights) if is_broadcastable(weights) else weights,
    )


def _with_weights(
    pages: DataFrame, weights: Scores, url_col: str, tokens_col: str, output_col: str
) -> DataFrame:
    """Add each URL's token weights as ``output_col``, skipping out-of-vocabulary tokens."""
    if isinstance(weights, DataFrame):
        return _with_lookup_values(pages, url_col, col(tokens_col), weights, output_col)
    get_weights = cache_per_worker(pages.sparkSession, partial(dict, weights))
    token_weights = apply_batched_udf(
        lambda tokens: [
            get_weights()[token] for token in tokens if token in get_weights()
        ],
        "array<double>",
        tokens_col,
    )
    return pages.withColumn(output_col, evaluate_once(token_weights))


class _UrlClassifier:
    def __init__(self, rules: list[Rule], prior: float):
        self._prior = prior
        self._most_labels = max((rule.host.count(".") + 1 for rule in rules), default=0)
        self._rules = defaultdict(list)
        for rule in rules:
            self._rules[rule.host].append(rule)

    def judge(
        self, host: str, path: str, tokens: list[str], weights: list[float]
    ) -> tuple:
        log_odds = self._prior + sum(weights)
        if rule := self._longest_rule(host, path):
            return host, path, rule.host + rule.path, rule.verdict, tokens, log_odds
        return host, path, None, BLOCK if log_odds > 0 else ALLOW, tokens, log_odds

    def _longest_rule(self, host: str, path: str) -> Rule | None:
        labels = host.rsplit(".", self._most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        matching_rules = (
            r
            for domain in domains
            for r in self._rules.get(domain, ())
            if path.startswith(r.path)
        )
        return max(
            matching_rules,
            key=lambda r: (len(r.host + r.path), r.verdict == BLOCK),
            default=None,
        )


def classify_urls(
    pages: DataFrame, rules: Iterable[Rule], model: UrlModel, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``tokens`` and ``block_log_odds``.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is null
    and the URL is blocked when its log-odds are positive. A URL that is null, empty or missing ``://``
    has an empty host and path and no tokens, so it is classified by the model's prior.
    """
    rules = list(rules)
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    get_classifier = cache_per_worker(
        pages.sparkSession, partial(_UrlClassifier, rules, model.prior)
    )
    schema = "host string, path string, rule string, verdict string, tokens array<string>, block_log_odds double"
    url_parts = url_host(named(url_col)), url_path(named(url_col))
    tokens_col = unique_column_name(pages, "url_tokens")
    weights_col = unique_column_name(pages, "url_weights")
    weighted = _with_weights(
        _with_tokens(pages, model.words, url_col, tokens_col),
        model.weights,
        url_col,
        tokens_col,
        weights_col,
    )
    verdicts = apply_batched_udf(
        lambda *row: get_classifier().judge(*row),
        schema,
        *url_parts,
        tokens_col,
        weights_col,
    )
    return with_struct_fields(weighted, verdicts).drop(tokens_col, weights_col)
