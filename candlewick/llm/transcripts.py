"""Chat transcripts into turns: a hidden Markov model over lines recovers who speaks.

Each line is in one of two states for each role: it begins a turn of that role,
or it continues one.  What a line looks like (a speaker marker, its length, a
blank line before it and so on) depends on its state, and the state on that of
the line before.  All these chances are counts over transcripts whose turns
are known.  The Viterbi algorithm then finds the likeliest states of all lines
of another transcript together, so turns without a marker are found, too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]

#: A short name with signs around it, as speakers are marked at the start of a line.
MARKER = re.compile(r"[\s\[(<*#>|]{0,4}(\w{1,12})[\])>*|]{0,3}\s?[:\])>|][\])>*|]{0,3}\s*")

#: Number of values of each feature; names in markers are hashed.
MARKERS = 1024
FEATURES = {"marker": MARKERS, "length": 12, "question": 2, "after_blank": 2, "first": 2}

TURNS = "array<struct<role: string, text: string>>"


def line_features(lines: list[str]) -> np.ndarray:
    """One row of feature values for each line."""
    found = np.zeros((len(lines), len(FEATURES)), np.int64)
    for at, line in enumerate(lines):
        marker = MARKER.match(line)
        found[at] = (
            1 + crc32(marker[1].lower().encode()) % (MARKERS - 1) if marker else 0,
            min(len(line).bit_length(), FEATURES["length"] - 1),
            line.rstrip().endswith("?"),
            at > 0 and not lines[at - 1].strip(),
            at == 0,
        )
    return found


@dataclass
class RoleModel:
    """Log chances: of the first state, of each next state, and of feature values in each state."""

    first: np.ndarray
    following: np.ndarray
    seen: list[np.ndarray]

    def states(self, features: np.ndarray) -> list[int]:
        """The likeliest states: 2 * role for a line that begins a turn, one more for others."""
        fits = sum(table[:, features[:, i]] for i, table in enumerate(self.seen)).T
        score, back = self.first + fits[0], []
        for fit in fits[1:]:
            ways = score[:, None] + self.following
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + fit
        states = [int(score.argmax())]
        for came in reversed(back):
            states.append(int(came[states[-1]]))
        return states[::-1]

    def marks_speaker(self, marker: int) -> bool:
        """Whether lines with this marker mostly begin turns."""
        table = self.seen[0][:, marker]
        return marker > 0 and table[::2].max() > table[1::2].max()


def count_states(turns: DataFrame) -> DataFrame:
    """Counts of features and of neighbouring states over all conversations with known ``turns``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[int, int, int]] = Counter()
        for batch in batches:
            for known in batch.column("turns").to_pylist():
                lines, states = [], []
                for turn in known or ():
                    if turn["role"] in ROLES:
                        own = (turn["text"] or "").split("\n")
                        lines += own
                        begin = 2 * ROLES.index(turn["role"])
                        states += [begin] + [begin + 1] * (len(own) - 1)
                if lines:
                    counts[-1, 0, states[0]] += 1
                    counts.update((-2, a, b) for a, b in zip(states, states[1:], strict=False))
                    for feature, values in enumerate(line_features(lines).T.tolist()):
                        counts.update((feature, a, b) for a, b in zip(states, values, strict=True))
        columns = [pa.array([key[i] for key in counts], pa.int32()) for i in range(3)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], names=["kind", "a", "b", "n"])

    counted = turns.select("turns").mapInArrow(run, "kind int, a int, b int, n long")
    return counted.groupBy("kind", "a", "b").agg(F.sum("n").alias("n"))


def learn_roles(turns: DataFrame) -> RoleModel:
    """Fit the model to conversations with known ``turns`` (role, text as written in transcripts).

    The counts that reach the driver are as many as there are states and
    feature values, whatever the number of conversations.
    """
    states = 2 * len(ROLES)
    tables = {-1: np.ones((1, states)), -2: np.full((states, states), 0.01)}
    tables |= {i: np.full((states, size), 0.1) for i, size in enumerate(FEATURES.values())}
    for kind, a, b, n in count_states(turns).collect():
        tables[kind][a, b] += n
    logs = {kind: np.log(table / table.sum(axis=1, keepdims=True)) for kind, table in tables.items()}
    return RoleModel(logs[-1][0], logs[-2], [logs[i] for i in range(len(FEATURES))])


def split_turns(transcript: str, model: RoleModel) -> list[dict[str, str]]:
    """The turns of one transcript, without speaker markers and blank lines around them.

    A turn without text stays if a marker names its speaker.
    """
    lines = transcript.split("\n")
    features = line_features(lines)
    turns: list[dict] = []
    for line, marker, state in zip(lines, features[:, 0].tolist(), model.states(features), strict=True):
        if state % 2 == 0 or not turns:
            turns.append({"role": ROLES[state // 2], "text": [], "marked": model.marks_speaker(marker)})
            if turns[-1]["marked"]:
                line = line[MARKER.match(line).end() :]
        turns[-1]["text"].append(line)
    texts = ["\n".join(turn["text"]).strip("\n") for turn in turns]
    return [{"role": turn["role"], "text": text} for turn, text in zip(turns, texts, strict=True) if text or turn["marked"]]


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Turns and canonical form of ``transcripts`` (conv_id, transcript).

    Returns ``conv_id``, ``turns`` (role, text) and ``rendered``, where every
    turn is ``<|role|>``, a line break, its text and ``<|end|>``.  A null
    transcript gives nulls, an empty one no turns; a turn with a speaker marker
    and no text has an empty text.  Repeated rows are parsed
    one by one; other columns are ignored; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("transcript").to_pylist()
            turns = [None if text is None else split_turns(text, model) for text in texts]
            rendered = [
                None if own is None else "\n".join(f"<|{turn['role']}|>\n{turn['text']}<|end|>" for turn in own) for own in turns
            ]
            kind = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
            columns = [batch.column("conv_id"), pa.array(turns, kind), pa.array(rendered, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "turns", "rendered"])

    key = transcripts.schema["conv_id"].dataType.simpleString()
    return transcripts.select("conv_id", "transcript").mapInArrow(run, f"conv_id {key}, turns {TURNS}, rendered string")
