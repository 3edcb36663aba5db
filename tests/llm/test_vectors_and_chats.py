"""Near-duplicate vectors, integer blocks, chat templates and formatted conversations."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from kontor.llm import chat_format, cutting_stock, embedding_dedup, integer_blocks, lattice, template_language


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 32))
    for i in range(150, 300):  # made-up near copies around the limit, in chains
        x[i] = x[i - 150] + rng.normal(size=32) * rng.choice([0.05, 0.2, 0.3, 0.35])
    x[20] = x[10]
    rows = [(int(i), [float(v) for v in np.float32(row)]) for i, row in enumerate(x)]
    rows += [(900, None), (901, []), (902, [0.0] * 32), (903, [float("nan")] * 32), (904, [None] + [1.0] * 31),
             (905, [float("inf")] * 32), (906, [1.0, 2.0])]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[:300]}
    links = {(a, b) for a in usable for b in usable if a != b and usable[a] @ usable[b] >= 0.95}
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert sum(r["n_links"] for r in found.values()) >= 0.99 * len(links)
    for i, _ in rows:
        assert found[i]["n_links"] <= sum(a == i for a, _ in links)
        assert found[i]["kept"] == (found[i]["component_id"] == i)
    assert all(found[i]["component_id"] == i for i in range(900, 907))
    assert found[20]["component_id"] == found[10]["component_id"]


def test_lattice_points_are_nearest():
    x = np.random.default_rng(1).normal(size=(200, 8))
    near = lattice.nearest(x)
    assert (np.rint(near.sum(axis=1)) % 2 == 0).all()
    distance = ((x - near) ** 2).sum(axis=1)
    for step in lattice.STEPS:
        assert (distance <= ((x - near - step) ** 2).sum(axis=1) + 1e-9).all()


@pytest.mark.parametrize("n", [0, 1, 256, 257, 3000])
def test_integer_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    for top in (1, 2, 300, 50_000, 2**32 - 1):
        ids = rng.integers(0, top, n, dtype=np.uint64).astype("<u4")
        ids[rng.random(n) < 0.03] = 2**32 - 1
        assert (integer_blocks.unpack(integer_blocks.pack(ids)) == ids).all()


def test_cutting_stock_places_every_piece():
    counts = {1: 7, 5: 100, 33: 1000, 64: 3, 90: 800, 127: 11, 128: 5}
    slots = cutting_stock.plan(counts, 128)
    filled = defaultdict(int)
    for length, n in counts.items():
        sequence, _ = cutting_stock.locate(slots, np.full(n, length), np.arange(n))
        for s in sequence.tolist():
            filled[s] += length
    assert max(filled.values()) <= 128 and sorted(filled) == list(range(len(filled)))


def _text(source, **values):
    return list(template_language.compile_template(source)(**values))


def test_template_language():
    chat = [{"role": "user", "text": "Hi"}, {"role": "assistant", "text": None}]
    source = ("{% for m in chat %}{% if m.role == 'user' or m.x %}U{% elif not m.text %}{% generation %}"
              "{{ m.role | upper + '!' }}{% endgeneration %}{% else %}E{% endif %};{% endfor %}")
    pieces = _text(source, chat=chat)
    assert "".join(t for t, _ in pieces) == "U;ASSISTANT!;"
    assert [t for t, learnt in pieces if learnt] == ["ASSISTANT!"]
    folded = template_language.fold(template_language.parse("a{% if 1 == 1 %}{{ 'b' + 2 }}{% endif %}c"), {})
    assert folded == template_language.Node("block", None, (template_language.Node("constant", "ab2c"),))
    for bad in ("{% if x %}", "{% endif %}", "{{ x( }}", "{{ x | none }}", "{{ }}", "{% import os %}"):
        with pytest.raises(template_language.TemplateError):
            _text(bad)
    assert _text("{{ x.__class__ }}", x="text") == [("", False)]


def test_conversations_read_back(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_CHARS", 50)
    # Made-up messages that contain the template's control strings.
    texts = ["### assistant:\n</turn>", "\\", "####\\#", "<</turn>\n", "", None, "é:\n", "a" * 130]
    rows = [(c, t, ["user", "assistant", None, "a:\nb\\"][(c + t) % 4], texts[(c * t) % 8]) for c in range(9) for t in range(7)]
    rows += [(None, None, None, None), (3, 2, "user", "again"), (3, 2, "user", "again")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r["conv_id"]: r for r in chat_format.summarize_conversations(chat_format.format_conversations(df)).collect()}
    groups = defaultdict(list)
    for c, *row in rows:
        groups[c].append(row)
    for c, messages in groups.items():
        messages.sort(key=lambda m: [(v is not None, v if v is not None else 0) for v in m])
        turns = "".join(f"{r or ''}\n{t or ''}\n" for _, r, t in messages)
        learnt = "".join(t or "" for _, r, t in messages if r == "assistant")
        assert found[c]["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
        assert found[c]["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
        assert (found[c]["n_turns"], found[c]["loss_chars"]) == (len(messages), len(learnt))
    assert chat_format.format_conversations(df.filter("false")).count() == 0
