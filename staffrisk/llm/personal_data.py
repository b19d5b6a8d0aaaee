"""Personal data in texts: fixed patterns, and a skip-chain random field for what they miss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrisk.llm.rows import map_rows, release_memory
from staffrisk.llm.samples import sample_texts
from staffrisk.session import ship_package

KINDS = ("email", "ip", "card", "phone")
NOTHING = len(KINDS)  # the label of a candidate that isn't personal data
SAMPLE_ROWS = 4000  # most documents that the field's potentials are learned from
STRONGEST = 4.0  # bound of what a candidate's own form says, in log odds
DOUBT = 2.0  # log odds against a candidate that no fixed pattern finds
AGREEMENT = 7.0  # log odds that similar candidates have the same label
PASSES = 12  # rounds of message passing

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Forms that may be personal data if similar text elsewhere in the document is.
HIDDEN_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}+"
                          r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63}+){0,8}", re.ASCII)
NUMBER = re.compile(r"(?<![\w+])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?!\w)", re.ASCII)

AT_SIGN = re.compile(r"@|\(at\)|\[at\]")  # every HIDDEN_EMAIL has one
DIGIT = re.compile("[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their @ outward, so that long unbroken texts take linear time."""
    last = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            yield start, match.end()
            last = match.end()


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything the fixed patterns find, by kind and start."""
    if not re.search(r"[0-9@]", text):
        return []
    spans = [(0, *span) for span in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append((3, *m.span()))
    return spans


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(label, start, end) in text order: the fixed spans, and looser forms that none of them overlaps."""
    found = list(spans)
    for pattern, needed in ((HIDDEN_EMAIL, AT_SIGN), (NUMBER, DIGIT)):
        if not needed.search(text):
            continue
        # Matches of one pattern never overlap each other, so one sweep over what was found before is enough.
        taken, at, reached = sorted(span[1:] for span in found), 0, 0
        for m in pattern.finditer(text):
            while at < len(taken) and taken[at][0] < m.end():
                reached = max(reached, taken[at][1])
                at += 1
            if reached <= m.start():
                found.append((NOTHING, *m.span()))
    return sorted(found, key=lambda s: s[1:])


def form(text: str) -> list[float]:
    """What the form of a candidate says, whatever its context."""
    digits = re.sub("[^0-9]", "", text)
    n = len(digits)
    return [1.0, float("@" in text or "at" in text), text.count(".") / 3, n / 10, float(n >= 16), float(8 <= n <= 15),
            float(text.startswith("+")), float("(" in text), float(n > 0 and passes_luhn(digits)), float(" " in text)]


def possible(text: str) -> np.ndarray:
    """Which labels a candidate may have at all."""
    digits = sum(map(str.isdigit, text))
    address = similarity_key(text) == re.split(r" ?(?:@|\(at\)|\[at\])", text)[0].lower() != text.lower()
    return np.array([address, not address and text.count(".") == 3, not address and digits >= 16,
                     not address and digits < 16, True])


def similarity_key(text: str) -> str:
    """Equal for candidates that are likely the same address or number, written differently."""
    name = re.split(r" ?(?:@|\(at\)|\[at\])", text)[0]
    return name.lower() if name != text else re.sub("[^0-9]", "", text)[-7:]


@dataclass
class SkipChainField:
    """Log potentials of labels given a candidate's form, and of neighbouring labels."""

    forms: np.ndarray
    neighbours: np.ndarray

    def labels(self, text: str, nodes: list[tuple[int, int, int]]) -> list[int]:
        """The most likely label of each candidate by loopy belief propagation.

        Candidates are linked with the next one in the text and, however far away,
        with the next similar one. Labels of fixed spans are given.
        """
        n = len(nodes)
        own = np.clip(np.array([form(text[start:end]) for _, start, end in nodes]) @ self.forms, -STRONGEST, STRONGEST)
        for i, (label, _, _) in enumerate(nodes):
            if label != NOTHING:
                own[i] = np.where(np.arange(NOTHING + 1) == label, 0, -50)
            else:
                own[i, NOTHING] += DOUBT
                own[i, ~possible(text[nodes[i][1] : nodes[i][2]])] = -50
        edges = [(i, i + 1, self.neighbours) for i in range(n - 1)]
        last: dict[str, int] = {}
        same = AGREEMENT * np.eye(NOTHING + 1)
        for i, (_, start, end) in enumerate(nodes):
            key = similarity_key(text[start:end])
            if key in last:
                edges.append((last[key], i, same))
            last[key] = i
        if not edges:
            return own.argmax(axis=1).tolist()
        source = np.array([e[0] for e in edges] + [e[1] for e in edges])
        target = np.array([e[1] for e in edges] + [e[0] for e in edges])
        potentials = np.stack([e[2] for e in edges] + [e[2].T for e in edges])
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), NOTHING + 1))
        for _ in range(PASSES):
            belief = own.copy()
            np.add.at(belief, target, messages)
            given = belief[source] - messages[back]
            new = np.logaddexp.reduce(given[:, :, None] + potentials, axis=1)
            messages = (messages + new - new.max(axis=1, keepdims=True)) / 2
        belief = own.copy()
        np.add.at(belief, target, messages)
        return belief.argmax(axis=1).tolist()

    def spans(self, text: str | None) -> tuple[list, list]:
        """(fixed spans, all spans) of a text as (kind, start, end), by kind and start."""
        text = text or ""
        fixed = fixed_spans(text)
        nodes = candidates(text, fixed)
        if len(nodes) == len(fixed):
            return fixed, fixed
        more = [(kind, start, end) for kind, (label, start, end) in zip(self.labels(text, nodes), nodes)
                if label == NOTHING and kind != NOTHING]
        return fixed, sorted(fixed + more)


def fit_field(docs: DataFrame) -> SkipChainField:
    """Learn the potentials from the candidates of at most SAMPLE_ROWS different texts.

    The fixed patterns label them; all other candidates count as nothing. Only ten
    numbers per candidate reach the driver.
    """
    dense = docs.where(F.col("text").rlike("[0-9]{2}|@")).select(F.lit("any").alias("lang"), "text")
    sample = sample_texts(dense, SAMPLE_ROWS).select("text")

    def rows(source):
        for (text,) in source:
            before = -1
            for label, start, end in candidates(text, fixed_spans(text))[:100]:
                yield label, before, form(text[start:end])
                before = label

    found = map_rows(sample, rows, "label int, before int, form array<double>").collect()
    labels = np.array([row.label for row in found], int)
    x = np.array([row.form for row in found]).reshape(len(found), len(form("")))
    y = np.eye(NOTHING + 1)[labels]
    weights = np.zeros((x.shape[1], NOTHING + 1))
    for _ in range(400 if len(found) else 0):  # multinomial logistic regression by gradient steps
        p = np.exp(x @ weights - np.logaddexp.reduce(x @ weights, axis=1, keepdims=True))
        weights += x.T @ (y - p) / len(x) - 1e-3 * weights
    pairs = np.ones((NOTHING + 1, NOTHING + 1))
    for row in found:
        if row.before >= 0:
            pairs[row.before, row.label] += 1
    chance = pairs.sum(axis=1, keepdims=True) * pairs.sum(axis=0) / pairs.sum()
    return SkipChainField(weights, np.clip(np.log(pairs / chance), -1, 1))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text, one row per row of ``docs``.

    doc_id; n_email, n_ip, n_card and n_phone as the fixed patterns count them;
    base_sha256 over those spans; spans, a list "kind:start:end" of all spans in
    code points, with those the random field adds. A null text has none.
    """
    field = fit_field(docs)

    def rows(source):
        for doc_id, text in source:
            fixed, spans = field.spans(text)
            yield (doc_id, *(sum(kind == k for kind, _, _ in fixed) for k in range(NOTHING)),
                   hashlib.sha256(listed(fixed).encode()).hexdigest(), listed(spans))

    return map_rows(docs.select("doc_id", "text"), rows, "doc_id long, n_email long, n_ip long, n_card long, "
                    "n_phone long, base_sha256 string, spans string")


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def without_personal_data(spark: SparkSession, field: SkipChainField, text: str | Column) -> Column:
    """A text column with each span replaced by its kind, as in "<email>"; null stays null."""
    ship_package(spark)

    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: t if t is None else masked(t, field.spans(t)[1]))
        release_memory()

    return F.pandas_udf(replace, "string")(text)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
