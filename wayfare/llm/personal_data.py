"""Finding personal data and secrets in text.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  A linear-chain conditional random field over word shapes adds what
no pattern fixes, such as access tokens.  It is trained in a second from a
small labelled table and applied to whole texts in numpy batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class Span(NamedTuple):
    """``start`` and ``end`` (exclusive) count code points."""

    start: int
    end: int
    kind: str
    fixed: bool  # found by a pattern


KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where a run of digits starts keeps the search linear on long runs.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and then kind; matches of one kind never overlap."""
    found = [Span(a, b, "email", True) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(Span(*m.span(), "ip", True))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append(Span(*m.span(), "card", True))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(Span(*m.span(), "phone", True))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


# Shapes: letters become x or X, digits d, every other ASCII character stays.
SHAPE = bytes(
    ord("X") if chr(c).isupper() and c < 128 else ord("d") if 48 <= c < 58 else ord("x") if c >= 128 or chr(c).isalpha() else c
    for c in range(256)
)
EDGE = b""  # the shape beyond either end of a text


def shape_features(shape: bytes) -> list[bool]:
    """Yes-or-no facts about one word shape."""
    letters_and_digits = re.sub(rb"[^xXd]", b"", shape).lower()
    switches = len(re.findall(rb"xd|dx", letters_and_digits))
    digits = shape.count(b"d")
    return [
        True,
        shape == EDGE,
        not letters_and_digits and shape != EDGE,
        shape[-1:] in (b"=", b":"),
        b"@" in shape,
        b"." in shape[:-1] and digits > 0,
        digits == 0,
        0 < digits < 7,
        digits >= 7,
        digits > 0 and switches == 0,
        0 < switches < 4,
        switches >= 4,
        len(letters_and_digits) >= 16,
        len(letters_and_digits) >= 16 and switches >= 4,
        shape[:1] == b"+",
    ]


# Made-up sentences; what stands in double brackets is labelled with the kind before the bar.
EXAMPLES = [
    'token = [[secret|"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"]] and more text follows here.',
    "The key: [[secret|a94a8fe5ccb19ba61c4c0873d391e987982fbbd3]] must be changed today",
    'api_key = [[secret|"sk4f9a8b7c6d5e4f3a2b1c0d9e8f7a6b5c"]]; keep it safe, please.',
    "password=abc is no token. It was changed in 2019.",
    "Set secret = [[secret|5baa61e4c9b93f3f0682250b6cf8331b7ee68fd8]] | next | cell |",
    'und token = [[secret|"2fd4e1c67a2d28fced849ee1bb76e7391b93eb12"]]%%% der die das',
    "Write to [[email|jo@localhost]] or call the office, then wait for the answer.",
    "Mail [[email|ann.b@intranet]] about order 4539578763621486 of last week.",
    "Ask [[email|team@mailhost]], not the desk on floor 12, room 4b.",
    "In 1999 the 3rd team won 12 games, 4 more than in 1998.",
    "Order 1234567890123456 was sent on 2020-01-31 at 12:30.",
    "Version 1.2.3 of module b2b runs on x86 and arm64 machines.",
    "Call +1 (555) 555-0100 now. The line is open from 9 to 5.",
    "Server 10.1.2.3 answers slowly. Restart it with care and patience.",
    "THE PRICES!! ARE!! LOW!! TODAY!! 50% OFF!!",
    "the | table | has | 7 | rows | and | 3 | columns |",
    "de la rue du 8 mai 1945, 75010 Paris, et une autre.",
    "and&&& of%%% the### 9988776655443322$$$ words*** here.",
    "See chapter 4: the long internationalization-and-localization-of-software part.",
    "= 5 : 3 = 7 and a1 b2 c3 d4",
]


def labelled_tokens(example: str) -> tuple[list[bytes], list[str]]:
    """Word shapes and labels of one example."""
    shapes, labels = [], []
    for piece in re.split(r"(\[\[.*?\]\]\S*)", example):
        marked = re.match(r"\[\[(\w+)\|(.*?)\]\](\S*)", piece)
        words = (marked[2] + marked[3] if marked else piece).encode().translate(SHAPE).split()
        shapes += words
        labels += [marked[1] if marked else "other"] * len(words)
    return shapes, labels


class ConditionalRandomField:
    """Scores ``own``, ``left`` and ``right`` (features by labels) and ``moves`` between labels."""

    def __init__(self, labels: list[str]) -> None:
        self.labels = labels
        size = (len(shape_features(EDGE)), len(labels))
        self.own, self.left, self.right = np.zeros(size), np.zeros(size), np.zeros(size)
        self.moves = np.zeros((len(labels), len(labels)))

    @classmethod
    def train(cls, examples: list[str], rounds: int = 400, rate: float = 0.2, decay: float = 0.002) -> ConditionalRandomField:
        """Gradient ascent on the conditional log-likelihood with weight decay."""
        parsed = [labelled_tokens(e) for e in examples]
        model = cls(["other", *sorted({label for _, row in parsed for label in row} - {"other"})])
        data = []
        for shapes, labels in parsed:
            x = np.array([shape_features(s) for s in [EDGE, *shapes, EDGE]], float)
            data.append((x, np.eye(len(model.labels))[[model.labels.index(y) for y in labels]]))
        for _ in range(rounds):
            steps = [np.zeros_like(w) for w in model._weights()]
            for x, y in data:
                marginals, pairs = model._expected(model._emissions(x))
                miss = y - marginals
                steps[0] += x[1:-1].T @ miss
                steps[1] += x[:-2].T @ miss
                steps[2] += x[2:].T @ miss
                steps[3] += y[:-1].T @ y[1:] - pairs
            for weights, step in zip(model._weights(), steps, strict=True):
                weights += rate * (step / len(data) - decay * weights)
        return model

    def _weights(self) -> list[np.ndarray]:
        return [self.own, self.left, self.right, self.moves]

    def _emissions(self, x: np.ndarray) -> np.ndarray:
        return x[1:-1] @ self.own + x[:-2] @ self.left + x[2:] @ self.right

    def _expected(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of labels and summed marginals of neighbouring labels (forward-backward)."""
        scores, moves = np.exp(emissions - emissions.max(1, keepdims=True)), np.exp(self.moves)
        ahead, back = scores.copy(), np.ones_like(scores)
        for t in range(1, len(scores)):
            ahead[t] *= ahead[t - 1] @ moves
            ahead[t] /= ahead[t].sum()
        for t in range(len(scores) - 2, -1, -1):
            back[t] = moves @ (scores[t + 1] * back[t + 1])
            back[t] /= back[t].sum()
        marginals = ahead * back
        pairs = np.zeros_like(moves)
        for t in range(1, len(scores)):
            joint = ahead[t - 1][:, None] * moves * (scores[t] * back[t])
            pairs += joint / joint.sum()
        return marginals / marginals.sum(1, keepdims=True), pairs

    def viterbi(self, emissions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Best labels of many sequences at once; ``emissions`` is (sequence, step, label), padded."""
        count, steps, _ = emissions.shape
        best, came = emissions[:, 0], np.zeros(emissions.shape, np.int8)
        stay = np.arange(emissions.shape[2])
        for t in range(1, steps):
            options = best[:, :, None] + self.moves
            inside = (t < sizes)[:, None]
            came[:, t] = np.where(inside, options.argmax(1), stay)
            best = np.where(inside, options.max(1) + emissions[:, t], best)
        path = np.zeros((count, steps), np.int8)
        path[:, -1] = best.argmax(1)
        for t in range(steps - 1, 0, -1):
            path[:, t - 1] = came[np.arange(count), t, path[:, t]]
        return path


class _ShapeTable(dict):
    """Numbers word shapes as they come and keeps their three score rows."""

    def __init__(self, model: ConditionalRandomField) -> None:
        self.model, self.rows = model, []

    def __missing__(self, shape: bytes) -> int:
        x = np.array(shape_features(shape), float)
        self.rows.append((x @ self.model.own, x @ self.model.left, x @ self.model.right))
        self[shape] = len(self.rows) - 1
        return self[shape]


RUNS, CELLS = 1000, 1 << 18  # runs of words decoded together, and their number times the longest


def _run_groups(sizes: np.ndarray) -> Iterator[slice]:
    """Cuts ascending ``sizes`` into groups of at most :data:`RUNS` runs and :data:`CELLS` padded words."""
    start = 0
    while start < len(sizes):
        part = sizes[start : start + RUNS]
        fitting = np.searchsorted(part * np.arange(1, len(part) + 1), CELLS, "right")
        yield slice(start, start + max(1, int(fitting)))
        start += max(1, int(fitting))


def tag_words(model: ConditionalRandomField, texts: list[bytes]) -> list[dict[int, str]]:
    """Per text: the positions of words that are not ``other``, with their labels.

    A word whose lead for ``other`` exceeds all that moves between labels could
    change is ``other`` on every best path.  Only the runs between such words
    need decoding, and the result is that of decoding the whole text.
    """
    table = _ShapeTable(model)
    words = [t.translate(SHAPE).split() for t in texts]
    ids = [table[EDGE]]
    for row in words:
        ids.extend(map(table.__getitem__, row))
        ids.append(table[EDGE])
    ids, scores = np.array(ids), np.array(table.rows)
    emissions = np.zeros((len(ids), len(model.labels)))
    emissions[1:-1] = scores[ids[1:-1], 0] + scores[ids[:-2], 1] + scores[ids[2:], 2]
    reach = 2 * (model.moves.max() - model.moves.min())
    sure = (emissions[:, :1] - emissions[:, 1:]).min(1) > reach
    sure |= ids == table[EDGE]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], sure, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    starts_of_texts = np.cumsum([1] + [len(row) + 1 for row in words])
    found: list[dict[int, str]] = [{} for _ in texts]
    order = np.argsort(ends - starts, kind="stable")
    for group in (order[part] for part in _run_groups((ends - starts)[order])):
        first, sizes = starts[group], ends[group] - starts[group]
        runs = emissions[np.minimum(first[:, None] + np.arange(sizes.max()), len(ids) - 1)]
        # A sure neighbour adds the move from or to ``other``; beyond an end of the text there is none.
        follows, leads = ids[first - 1] != table[EDGE], ids[first + sizes] != table[EDGE]
        runs[follows, 0] += model.moves[0]
        runs[leads, sizes[leads] - 1] += model.moves[:, 0]
        path = model.viterbi(runs, sizes) * (np.arange(sizes.max()) < sizes[:, None])
        for row, step in zip(*np.nonzero(path), strict=True):
            word = first[row] + step
            text = int(np.searchsorted(starts_of_texts, word, "right")) - 1
            found[text][int(word - starts_of_texts[text])] = model.labels[path[row, step]]
    return found


WORD = re.compile(r"[^\x20\x09-\x0D]+")
WRAPPING = "\"'`.,;:!?()[]{}<>|#*$%&="


def _labelled_spans(text: str, tagged: dict[int, str], taken: list[Span]) -> Iterator[Span]:
    """Tagged words without the punctuation around them, where no pattern has matched."""
    if not tagged:
        return
    for number, word in enumerate(WORD.finditer(text)):
        if number in tagged:
            start = word.start() + len(word[0]) - len(word[0].lstrip(WRAPPING))
            end = start + len(word[0].strip(WRAPPING))
            if start < end and not any(s.start < end and start < s.end for s in taken):
                yield Span(start, end, tagged[number], False)


def find_spans(model: ConditionalRandomField, texts: list[str]) -> list[list[Span]]:
    """All spans of each text, by start; those of patterns first where starts are equal."""
    tagged = tag_words(model, [t.encode() for t in texts])
    result = []
    for text, tags in zip(texts, tagged, strict=True):
        fixed = pattern_spans(text)
        result.append(sorted([*fixed, *_labelled_spans(text, tags, fixed)], key=lambda s: s.start))
    return result


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind, such as ``[EMAIL]``; overlapping spans become one."""
    pieces, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            pieces += [text[at : span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*pieces, text[at:]])


CHUNK_CHARS = 1 << 20  # text worked on at once, which bounds a task's memory
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("fixed", pa.bool_())]))


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of bounded total length, each with its offset in the batch; null counts as empty."""
    start, size = 0, 0
    sizes = [len(t.as_buffer()) if t.is_valid else 0 for t in texts]
    for i, n in enumerate([*sizes, CHUNK_CHARS + 1]):
        if i > start and size + n > CHUNK_CHARS:
            yield start, [t or "" for t in texts.slice(start, i - start).to_pylist()]
            start, size = i, 0
        size += n


def annotate(docs: DataFrame, examples: list[str] = EXAMPLES, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: the id and ``spans``.

    ``examples`` is the labelled table the random field is trained from.  Null
    and empty texts have no spans; repeated rows are repeated in the result.
    Other input columns are left out.
    """
    model = ConditionalRandomField.train(examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _chunks(batch.column(1)):
                spans = [[s._asdict() for s in row] for row in find_spans(model, texts)]
                ids = batch.column(0).slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(spans, _SPANS)], [doc, "spans"])

    schema = f"`{doc}` {dict(docs.dtypes)[doc]}, spans array<struct<start:bigint,end:bigint,kind:string,fixed:boolean>>"
    return docs.select(doc, text).mapInArrow(run, schema)


def redacted(docs: DataFrame, examples: list[str] = EXAMPLES, text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in ``text``; all else stays, and null stays null."""
    model = ConditionalRandomField.train(examples)
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _chunks(batch.column(place)):
                part = batch.slice(start, len(texts))
                clean = [redact(t, s) for t, s in zip(texts, find_spans(model, texts), strict=True)]
                present = part.column(place).is_valid().to_pylist()
                clean = pa.array([c if p else None for c, p in zip(clean, present, strict=True)], pa.string())
                columns = [clean if i == place else c for i, c in enumerate(part.columns)]
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
