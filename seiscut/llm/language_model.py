"""Language-model scores from a log-bilinear neural model over word classes.

Words are runs of bytes outside ``[\\x20\\x09-\\x0D]``, A-Z lowered; every text ends
with one end token. The most frequent words are classes of their own, all others
are grouped by their last bytes. The model predicts the class of a token from the
classes before it: a sum of their vectors, weighted by position, is compared with
the vector of every class. The word within its class follows the corpus counts,
with room for unseen words, so the probabilities of all words sum to one.

The model is trained on all training texts by noise-contrastive estimation. Each
task learns from its share of them, and the results are averaged by the number of
tokens. Scoring multiplies whole blocks of context vectors with the class matrix
and normalises exactly.

Null texts count as empty and hold the end token alone. Repeated rows are scored,
and learned from, each on their own. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscut.llm.words import Block, ByteHashes, Words, blocks, words
from seiscut.session import materialize, ship_package

#: Classes of single words (the end token is the first), and classes by word ending.
OWN, ENDINGS = 128, 128
CLASSES = OWN + ENDINGS
CONTEXT, WIDTH = 4, 16
#: Most frequent words whose counts every task holds; counts of others are joined.
COMMON_WORDS = 1 << 18

_END = np.int64(0)


def _ending(block: Block, w: Words) -> np.ndarray:
    return (ByteHashes(block.data, fold_case=True).of(np.maximum(w.ends - 2, w.starts), w.ends, 7) % np.uint64(ENDINGS)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each batch with their ending class and number; the end token is word 0."""
    for batch in batches:
        found, endings = [], []
        for block in blocks(batch.column("text")):
            w = words(block)
            found.append(w.hashes)
            endings.append(_ending(block, w).astype(np.int16))
        if not found:
            continue
        word, first, n = np.unique(np.concatenate(found), return_index=True, return_counts=True)
        ending = np.concatenate(endings)[first]
        columns = [np.append(word.view(np.int64), _END), np.append(ending.astype(np.int64), -1), np.append(n, len(batch))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "ending", "n"])


@dataclass
class Lexicon:
    """What the corpus counts say: totals, the common words' counts and the size of every ending class."""

    tokens: int
    kinds: int
    common: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    own_counts: np.ndarray
    ending_mass: np.ndarray

    def classes(self, block: Block, w: Words) -> np.ndarray:
        place = np.searchsorted(self.own, w.hashes).clip(max=max(len(self.own) - 1, 0))
        known = self.own[place] == w.hashes if len(self.own) else np.zeros(len(w.hashes), bool)
        return np.where(known, place + 1, OWN + _ending(block, w))


def build_lexicon(counts: DataFrame) -> Lexicon:
    """Summarise the table of word counts (``word``, ``ending``, ``n``) within fixed bounds."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()

    def most_frequent(limit: int) -> tuple[np.ndarray, np.ndarray]:
        """The words above the lowest count that at most ``limit`` words reach."""
        reach, least = 0, None
        for row in counts.where("word <> 0").groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(limit).toLocalIterator():
            reach += row["words"]
            if reach > limit:
                break
            least = row["n"]
        rows = counts.where("word <> 0").where(F.col("n") >= (least if least is not None else math.inf)).select("word", "n").toArrow()
        word, n = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
        order = np.argsort(word)
        return word[order], n[order]

    common, n = most_frequent(COMMON_WORDS)
    top = np.sort(np.lexsort((common, -n))[: OWN - 1])
    mass = np.zeros(ENDINGS)
    for row in counts.where("word <> 0").groupBy("ending").agg(F.sum(F.col("n") + 1).alias("m")).collect():
        mass[row["ending"]] = row["m"]
    own = common[top]
    endings = {}
    wanted = [int(x) for x in own.view(np.int64)]
    for row in counts.where(F.col("word").isin(wanted)).select("word", "ending", "n").collect() if wanted else []:
        endings[row["word"]] = row["ending"]
        mass[row["ending"]] -= row["n"] + 1
    return Lexicon(total["n"], total["v"], common, n, own, n[top], mass + 1)


@dataclass
class LogBilinear:
    """Class vectors as context (last row: before the text) and as prediction, biases, and weights by position."""

    context: np.ndarray
    position: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    def expected(self, before: np.ndarray) -> np.ndarray:
        return (self.context[before] * self.position).sum(1)

    def log_probabilities(self, before: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural log probability of each class after its context, normalised over all classes."""
        out = np.empty(len(classes))
        for k in range(0, len(classes), 4096):
            scores = self.expected(before[k : k + 4096]) @ self.target.T + self.bias
            own = scores[np.arange(len(scores)), classes[k : k + 4096]]
            top = scores.max(1, keepdims=True)
            out[k : k + 4096] = own - top[:, 0] - np.log(np.exp(scores - top).sum(1))
        return out


def _sequence(w: Words, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of a block with their ends: classes, the classes before each, and token numbers of the ends."""
    ends = np.cumsum(w.counts + 1) - 1
    n = len(classes) + len(ends)
    token = np.ones(n, bool)
    token[ends] = False
    line = np.zeros(n, np.int64)
    line[token] = classes
    place = np.arange(n) - np.repeat(ends - w.counts, w.counts + 1)
    before = np.full((n, CONTEXT), CLASSES)
    for k in range(CONTEXT):
        before[k + 1 :, k] = np.where(place[k + 1 :] > k, line[: n - k - 1], CLASSES)
    return line, before, ends


def learn(model: LogBilinear, noise: np.ndarray, line: np.ndarray, before: np.ndarray, squares: list[np.ndarray], random: np.random.Generator, *, batch: int = 2048, samples: int = 64, rate: float = 0.1) -> None:
    """One pass of noise-contrastive estimation over a shuffled sequence; updates the model in place."""
    order = random.permutation(len(line))
    odds = np.log(samples * noise)
    for k in range(0, len(order), batch):
        rows = order[k : k + batch]
        target, ctx = line[rows], before[rows]
        vectors = model.context[ctx]
        expected = (vectors * model.position).sum(1)
        drawn = random.choice(CLASSES, samples, p=noise)
        real = (expected * model.target[target]).sum(1) + model.bias[target] - odds[target]
        fake = expected @ model.target[drawn].T + model.bias[drawn] - odds[drawn]
        up = 1 / (1 + np.exp(np.clip(real, -30, 30)))
        down = -1 / (1 + np.exp(-np.clip(fake, -30, 30)))
        pull = up[:, None] * model.target[target] + down @ model.target[drawn]

        def scatter(at: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
            place = (at[:, None] * WIDTH + np.arange(WIDTH)).ravel()
            return np.bincount(place, values.ravel(), rows * WIDTH).reshape(rows, WIDTH)

        bias = np.bincount(target, up, CLASSES) + np.bincount(drawn, down.sum(0), CLASSES)
        aim = scatter(target, up[:, None] * expected, CLASSES) + scatter(drawn, down.T @ expected, CLASSES)
        given = scatter(ctx.ravel(), (pull[:, None, :] * model.position).reshape(-1, WIDTH), CLASSES + 1)
        weight = (vectors * pull[:, None, :]).sum(0)
        for value, slope, seen in zip((model.context, model.position, model.target, model.bias), (given, weight, aim, bias), squares, strict=True):
            slope = slope / len(rows)
            seen += slope**2
            value += rate * slope / np.sqrt(seen + 1e-8)


def train(texts: DataFrame, lexicon: Lexicon, rounds: int = 1) -> LogBilinear:
    """Train on the column ``text`` of all rows; every round averages what the tasks have learned."""
    mass = np.concatenate(([1.0], np.zeros(OWN - 1), lexicon.ending_mass))
    mass[1 : 1 + len(lexicon.own)] += lexicon.own_counts
    noise = (mass + 1) / (mass + 1).sum()
    random = np.random.default_rng(3)
    model = LogBilinear(
        random.normal(0, 0.1, (CLASSES + 1, WIDTH)), np.ones((CONTEXT, WIDTH)), random.normal(0, 0.1, (CLASSES, WIDTH)), np.log(noise)
    )
    sizes = [CLASSES + 1, CONTEXT, CLASSES, CLASSES]

    for _ in range(rounds):
        start = model

        def task(batches: Iterator[pa.RecordBatch], start: LogBilinear = start) -> Iterator[pa.RecordBatch]:
            own = LogBilinear(start.context.copy(), start.position.copy(), start.target.copy(), start.bias.copy())
            squares = [np.zeros_like(x) for x in (own.context, own.position, own.target, own.bias)]
            random, tokens = np.random.default_rng(TaskContext.get().partitionId()), 0
            for batch in batches:
                for block in blocks(batch.column("text")):
                    w = words(block)
                    line, before, _ = _sequence(w, lexicon.classes(block, w))
                    learn(own, noise, line, before, squares, random)
                    tokens += len(line)
            if tokens:
                bias = np.pad(own.bias[:, None], ((0, 0), (0, WIDTH - 1)))
                rows = np.concatenate([own.context, own.position, own.target, bias]) * tokens
                lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), WIDTH).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(np.full(len(rows), float(tokens))), lists], ["row", "tokens", "sums"])

        learned = texts.select("text").mapInArrow(task, "row long, tokens double, sums array<double>")
        sums = [F.sum(F.col("sums")[k]) / F.sum("tokens") for k in range(WIDTH)]
        rows = learned.groupBy("row").agg(F.array(*sums).alias("mean")).orderBy("row").collect()
        if not rows:
            break
        context, position, target, bias = np.split(np.array([r["mean"] for r in rows]), np.cumsum(sizes)[:-1])
        model = LogBilinear(context, position, target, bias[:, 0])
    return LogBilinear(*(x.astype(np.float32) for x in (model.context, model.position, model.target, model.bias)))


def _scorer(lexicon, model, names: list[str]):
    """Score texts as far as common words go; ``rare`` lists the words whose counts are still to be added."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lex, net = lexicon.value, model.value
        row = TaskContext.get().partitionId() << 33
        log_counts, log_mass = np.log10(lex.counts + 1), np.log10(lex.ending_mass)
        for batch in batches:
            for block in blocks(batch.column("text")):
                w, n = words(block), len(block)
                classes = lex.classes(block, w)
                line, before, _ = _sequence(w, classes)
                doc = np.repeat(np.arange(n), w.counts)
                place = np.searchsorted(lex.common, w.hashes).clip(max=max(len(lex.common) - 1, 0))
                common = lex.common[place] == w.hashes if len(lex.common) else np.zeros(len(w.hashes), bool)
                counted = np.where(common, log_counts[place], 0) if len(lex.common) else np.zeros(len(w.hashes))
                by_ending = classes >= OWN
                inner = np.where(by_ending, counted - log_mass[classes - OWN], 0)
                outer = np.bincount(np.repeat(np.arange(n), w.counts + 1), net.log_probabilities(before, line), n) / math.log(10)
                rare = w.hashes[~common].view(np.int64)
                ends = np.concatenate(([0], np.cumsum(np.bincount(doc[~common], minlength=n)))).astype(np.int32)
                columns = [
                    *(c.slice(block.first_row, n) for c in batch.columns[: len(names)]),
                    pa.array(row + np.arange(n)),
                    pa.array(w.counts + 1),
                    pa.array(np.bincount(doc, common, n).astype(np.int64)),
                    pa.array(np.bincount(doc, counted, n)),
                    pa.array(outer + np.bincount(doc, inner, n)),
                    pa.ListArray.from_arrays(ends, pa.array(rare)),
                ]
                row += n
                yield pa.RecordBatch.from_arrays(columns, [*names, "row", "n_tokens", "n_common", "counted", "modelled", "rare"])

    return scored


def language_model_scores(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model learned from the rows for which ``training`` holds.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under add-one
    word counts) and ``score`` (under the log-bilinear model).
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_col).alias("doc_id"), (~training).alias("held_out"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = source.where(~F.col("held_out")).select("text")
    counts = texts.mapInArrow(_counted, "word long, ending long, n long").groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))
    counts = materialize(counts)
    lexicon = build_lexicon(counts)
    model = train(texts, lexicon)

    kind = source.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, held_out boolean, row long, n_tokens long, n_common long, counted double, modelled double, rare array<long>"
    scored = _scorer(spark.sparkContext.broadcast(lexicon), spark.sparkContext.broadcast(model), ["doc_id", "held_out"])
    scores = materialize(source.select("doc_id", "held_out", "text").mapInArrow(scored, fields))
    rare = scores.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("seen"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    ends = counts.where("word = 0").agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    room = math.log10(lexicon.tokens + lexicon.kinds + 1)
    logs, seen = F.coalesce("logs", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    return scores.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + seen + int(ends > 0)).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + logs + math.log10(ends + 1) - F.col("n_tokens") * room).alias("base_score"),
        (F.col("modelled") + logs).alias("score"),
    )
