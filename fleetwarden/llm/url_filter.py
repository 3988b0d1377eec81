"""URL filtering with explicit allow/block rules and a word-based classifier as the fallback.

Names like `cheappills` are split into words by a Viterbi search over a unigram model. A multinomial
naive Bayes classifier then scores the words of the host and the path.
"""

import json
import math
import re
import zlib
from bisect import bisect_right
from collections import ChainMap
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwarden.llm.batches import Columns, expand_texts, map_texts
from fleetwarden.llm.urls import extract_host, extract_path
from fleetwarden.llm.words import group_sums
from fleetwarden.operators.bloom import bloom_predicate
from fleetwarden.operators.keyed import MANY_SALTS, lookup_join
from fleetwarden.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Keywords that identify a host as a gambling, adult, drug, advertising, spam or piracy site.
BLOCKLIST_WORDS = frozenset(
    """betting bets casino casinos gambling jackpot poker roulette slots
    adult escort escorts hentai nsfw porn porno xxx
    cialis pills viagra
    ads adserver clickbait popunder
    payday phishing scam spam
    keygen torrent torrents warez""".split()
)
# Words with at least this relative frequency (at most a million) are sent to every task. Rarer
# words stay in a table and are joined only to the URLs that contain them.
LEAST_WORD_SHARE = 1e-6

# Cost of an out-of-vocabulary word, in nats: a fixed penalty plus a penalty per letter.
_UNKNOWN_WORD, _UNKNOWN_LETTER = 10.0, 2.5
_N_FEATURES = 1 << 20
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Lexicon:
    """A unigram model that stores the negative log probability of each word.

    Words missing from `costs` are stored in `rare` as `word` and `cost` rows, which only
    `segment_urls` looks up. `lengths` lists the distinct lengths of all words in ascending order,
    and defaults to those in `costs`.
    """

    costs: dict[str, float]
    rare: DataFrame | None = None
    lengths: Sequence[int] = ()

    def __post_init__(self):
        object.__setattr__(
            self, "lengths", self.lengths or sorted({*map(len, self.costs)} - {0})
        )

    def segment(self, name: str) -> list[str]:
        """Return the most likely word segmentation, breaking ties by the longest last word."""
        # For each prefix, the minimum cost and the start index of its last word.
        best, best_oov = [(0.0, 0)], (math.inf, 0)
        for end in range(1, len(name) + 1):
            cost, start = min(best_oov, (best[-1][0] + _UNKNOWN_WORD, end - 1))
            best_oov = cost + _UNKNOWN_LETTER, start
            candidates = (
                (best[start][0] + self.costs[name[start:end]], start)
                for length in self.lengths[: bisect_right(self.lengths, end)]
                if name[(start := end - length) : end] in self.costs
            )
            best.append(min([best_oov, *candidates]))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def splitter(self) -> Callable[[str], list[str]]:
        """Return a function that splits a host or path into words, caching the segmentations."""
        segment = lru_cache(1 << 16)(self.segment)
        return lambda text: [
            w for name in _LETTERS.findall(text.lower()) for w in segment(name)
        ]


def load_bpe_words(tokenizer_path: str) -> list[str]:
    """Load words from a BPE vocabulary with end-of-word markers, roughly most frequent first."""
    vocab = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))["model"][
        "vocab"
    ]
    tokens = sorted(vocab, key=vocab.get)
    return [token[:-4] for token in tokens if re.fullmatch(r"[a-z]{2,}</w>", token)]


def fit_lexicon(pages: DataFrame, known_words: Sequence[str] = ()) -> Lexicon:
    """Fit a unigram model on word counts from page titles and hyphenated names in URLs.

    These are where sites write their names with explicit word boundaries. The counts are mixed
    equally with `known_words`, ordered most frequent first and assumed to follow Zipf's law.
    """
    title = F.regexp_extract("html", r"(?i)<title[^<>]*>([^<]*)", 1)
    title_words = F.regexp_extract_all(F.lower(title), F.lit(r"\p{L}+"), 0)
    hyphenated_pattern = r"(?<=-)\p{L}++|(?<!\p{L})\p{L}++(?=-)"
    url_words = F.regexp_extract_all(F.lower("url"), F.lit(hyphenated_pattern), 0)
    words = pages.select(
        F.explode(F.flatten(F.array_compact(F.array(title_words, url_words)))).alias(
            "word"
        )
    )
    counts = materialize(words.groupBy("word").count(), "url-words")
    total = counts.agg(F.sum("count")).first()[0] or 1
    is_frequent = F.col("count") >= total * LEAST_WORD_SHARE
    known = pa.table({"word": pa.array(known_words, pa.string())})
    known = pages.sparkSession.createDataFrame(known)
    infrequent = counts.filter(~is_frequent)
    frequent = (
        counts.filter(is_frequent)
        .union(infrequent.join(known, "word", "left_semi"))
        .toArrow()
    )
    cost = -F.log(F.col("count") / total / 2)
    rare_words = infrequent.join(known, "word", "left_anti").select(
        "word", cost.alias("cost")
    )
    freqs = dict(
        zip(frequent["word"].to_pylist(), frequent["count"].to_numpy() / total)
    )
    zipf = 1 / np.arange(1, len(known_words) + 1)
    for word, freq in zip(known_words, zipf / zipf.sum()):
        freqs[word] = freqs.get(word, 0) + freq
    costs = {word: -math.log(freq / 2) for word, freq in freqs.items()}
    if infrequent.isEmpty():
        return Lexicon(costs)
    lengths = {
        *infrequent.select(F.collect_set(F.length("word"))).first()[0],
        *map(len, costs),
    }
    return Lexicon(
        costs, materialize(rare_words, "rare-url-words"), sorted(lengths - {0})
    )


def _with_rare_words(
    rows: DataFrame, rare_words: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Add a `rare_words` map from each rare word in `host` to its cost, or null if none occur."""

    def extract_names(addresses: pa.Array) -> tuple[np.ndarray, Columns]:
        name_sets = [
            set(_LETTERS.findall(address.lower())) for address in addresses.to_pylist()
        ]
        row_idx = np.repeat(np.arange(len(name_sets)), list(map(len, name_sets)))
        return row_idx, [[name for name_set in name_sets for name in name_set]]

    addresses = rows.select("host").distinct()
    names = expand_texts(addresses, extract_names, "name string", ["host"], "host")
    names = materialize(names, "url-names")
    starts = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
    suffixes = names.select("name").distinct().select("name", starts)
    start = F.col("start")
    valid_lengths = F.filter(
        F.lit(list(lengths)), lambda n: start + n - 1 <= F.length("name")
    )
    word = F.explode(
        F.transform(valid_lengths, lambda n: F.substring("name", start, n))
    ).alias("word")
    words = suffixes.select("name", word).filter(bloom_predicate(rare_words, ["word"]))
    words = lookup_join(words, rare_words, ["word"], spread_by=["name"])
    by_name = words.groupBy("name").agg(
        F.collect_set(F.struct("word", "cost")).alias("words")
    )
    matches = lookup_join(
        names, materialize(by_name, "name-words"), ["name"], spread_by=["host"]
    )
    cost_map = F.map_from_entries(F.array_distinct(F.flatten(F.collect_list("words"))))
    by_host = materialize(
        matches.groupBy("host").agg(cost_map.alias("rare_words")), "address-words"
    )
    return lookup_join(rows, by_host, ["host"], "left", spread_by=[F.struct("*")])


def segment_urls(
    pages: DataFrame, lexicon: Lexicon, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Parse each `url` into `host` and `path`, and segment those into `host_words`/`path_words`."""
    costs, lengths = lexicon.costs, lexicon.lengths

    def segment_batch(addresses: pa.Array) -> Columns:
        default_split = Lexicon(costs, None, lengths).splitter()
        rows = []
        for line in addresses.to_pylist():
            rare_json, _, address = line.partition("\n")
            split = default_split
            if rare_json:
                split = Lexicon(
                    ChainMap(json.loads(rare_json), costs), None, lengths
                ).splitter()
            host, slash, rest = address.partition("/")
            rows.append((host, slash + rest, split(host), split(rest)))
        return list(zip(*rows))

    urls, rare_json = pages.withColumn(
        "host", F.concat(extract_host("url"), extract_path("url"))
    ), F.lit("")
    if lexicon.rare is not None:
        projected = urls.drop(*(set(pages.columns) - {"host", *keep}))
        urls = _with_rare_words(projected, lexicon.rare, lengths)
        rare_json = F.coalesce(F.to_json("rare_words"), rare_json)
    urls = urls.withColumn("host", F.concat_ws("\n", rare_json, "host"))
    schema = (
        "host string, path string, host_words array<string>, path_words array<string>"
    )
    return map_texts(urls, segment_batch, schema, keep, column="host")


def label_by_keywords(
    segmented: DataFrame, keywords: Collection[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Generate weak labels for unlabelled URLs: `blocked` is true if a host word is a keyword."""
    blocklist = F.lit(sorted(keywords)).cast("array<string>")
    return segmented.withColumn("blocked", F.arrays_overlap("host_words", blocklist))


@dataclass(frozen=True)
class UrlClassifier:
    """A naive Bayes model: the prior log-odds of `block` and a weight for each hashed word."""

    prior: float
    weights: np.ndarray

    def block_scores(self, texts: pa.Array) -> Columns:
        """Return P(`block`) for each whitespace-separated text. Unseen words have zero weight."""
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        hashes = [zlib.crc32(word.encode()) for word in encoded.dictionary.to_pylist()]
        weights = self.weights[np.array(hashes) % _N_FEATURES].astype(float)
        totals = group_sums(
            weights[encoded.indices.to_numpy()], words.value_lengths().to_numpy()
        )
        return [(1 + np.tanh((self.prior + totals) / 2)) / 2]


def fit_url_classifier(examples: DataFrame, smoothing: float = 0.1) -> UrlClassifier:
    """Fit multinomial naive Bayes on all segmented URLs whose `blocked` is not null.

    Each host is counted once per class and word so that large sites do not dominate the model.
    If either class has no examples, the classifier allows everything.
    """
    # Add an empty-string sentinel to every URL to count the hosts per class.
    words = F.explode(F.concat(F.array(F.lit("")), "host_words", "path_words")).alias(
        "word"
    )
    deduped = (
        examples.dropna(subset=["blocked"]).select("host", "blocked", words).distinct()
    )
    feature = F.when(F.col("word") != "", F.crc32("word") % _N_FEATURES).otherwise(
        _N_FEATURES
    )
    totals = deduped.groupBy(feature).agg(
        F.count_if(~F.col("blocked")), F.count_if("blocked")
    )
    features, *by_class = (column.to_numpy() for column in totals.toArrow().columns)
    counts = np.array(by_class)
    is_word = features < _N_FEATURES
    n_hosts = counts[:, ~is_word].sum(axis=1)
    weights = np.zeros(_N_FEATURES, np.float32)
    if not n_hosts.all():
        return UrlClassifier(-math.inf, weights)
    smoothed = counts[:, is_word] + smoothing
    log_p = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    weights[features[is_word]] = log_p[1] - log_p[0]
    return UrlClassifier(math.log(n_hosts[1] / n_hosts[0]), weights)


def match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each matched `host` and `path`.

    `rules` has `host`, `path` and `verdict` columns and can be of any size. A rule matches its host
    and all subdomains when its path is a prefix of the URL's path. Ties on length go to `block`,
    then to the lexicographically last rule. Rules containing a null are ignored.
    """
    rule_name = F.concat("host", "path")
    sort_key = F.struct(
        F.length(rule_name).alias("length"), "verdict", rule_name.alias("rule")
    )
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.col("host").alias("domain"),
        F.col("path").alias("prefix"),
        sort_key.alias("ranked"),
    )
    rules = materialize(rules, "url-rules")
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    suffixes = F.array(
        *[F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)]
    )
    domains = urls.select(
        "host", "path", F.explode(F.array_distinct(suffixes)).alias("domain")
    )
    matches = lookup_join(
        domains, rules, ["domain"], spread_by=["host", "path"], salts=MANY_SALTS
    )
    matches = matches.filter(F.startswith("path", "prefix"))
    longest = matches.groupBy("host", "path").agg(F.max("ranked").alias("ranked"))
    return longest.select("host", "path", "ranked.rule", "ranked.verdict")


def classify_urls(
    segmented: DataFrame,
    rules: DataFrame,
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the `page_id`, `host`, `path`, matching `rule` and `verdict` of each segmented URL.

    The output also has the classifier's `block_score` (a probability) and `host_words`. If no rule
    matches, a URL is blocked when its score exceeds `threshold`. A URL that is null or has no `://`
    has an empty host and path, so it is scored as a URL with no words.
    """
    with_text = segmented.withColumn(
        "text", F.concat_ws(" ", "host_words", "path_words")
    )
    keep_cols = ["page_id", "host", "path", "host_words"]
    scored = map_texts(
        with_text, classifier.block_scores, "block_score double", keep_cols
    )
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("verdict", model_verdict).alias("verdict")
    rule_matches = match_longest_rules(segmented, rules)
    joined = lookup_join(
        scored, rule_matches, ["host", "path"], "left", spread_by=["page_id"]
    )
    return joined.select(
        "page_id", "host", "path", "rule", verdict, "block_score", "host_words"
    )
