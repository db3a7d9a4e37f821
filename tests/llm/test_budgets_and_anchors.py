"""Mixing budgets and text anchors against plain Python, on small made-up documents."""

import random

import pytest
import xxhash

from litspark.llm import fingerprints, mixing


def _pour(budget, children):
    """Fill ``{name: (weight, capacity)}`` side by side, at the speed of their weights, until the budget is gone."""
    got = dict.fromkeys(children, 0.0)
    running = {name for name, (weight, _) in children.items() if weight > 0}
    while running and budget > 1e-9:
        speed = sum(children[c][0] for c in running)
        time = min(budget / speed, *((children[c][1] - got[c]) / children[c][0] for c in running))
        for c in running:
            got[c] += children[c][0] * time
        budget -= speed * time
        running = {c for c in running if children[c][1] - got[c] > 1e-9}
    return got


@pytest.mark.parametrize("total", [150, 900, 10_000])
def test_budgets_equal_pouring_step_by_step(spark, total):
    sizes = {("en", "web"): 40, ("en", "books"): 200, ("de", "web"): 90, ("de", "news"): 15, (None, "web"): 30,
             ("it", "news"): 60}
    keys = [key for key, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, "word", *key) for i, key in enumerate(keys)],
                                 "doc_id long, text string, lang string, source string")
    by_lang, by_source, epochs = {"en": 0.6, "de": 0.3, "*": 0.1}, {"web": 3.0}, 3
    plan = mixing.plan_mix(docs, [("lang", by_lang), ("source", by_source)], total_tokens=total, max_epochs=epochs)

    room = {(lang or "none", source): n * epochs for (lang, source), n in sizes.items()}
    langs = {lang: (by_lang.get(lang, 0.05), sum(n for key, n in room.items() if key[0] == lang)) for lang, _ in room}
    expected = {}
    for lang, budget in _pour(min(total, sum(room.values())), langs).items():
        sources = {s: (by_source.get(s, 1.0), n) for (other, s), n in room.items() if other == lang}
        expected |= {(lang, s): b for s, b in _pour(budget, sources).items()}

    copies = {}
    for r in plan.collect():
        copies.setdefault((r.level_0, r.level_1), []).append(r.copies)
    assert copies.keys() == expected.keys()
    for key, found in copies.items():
        assert expected[key] - 1 - 1e-6 < sum(found) <= expected[key] + 1e-6
        assert max(found) - min(found) <= 1 and max(found) <= epochs


def _hash(*values):
    """The engine's 64-bit hash of one or more strings or longs, each seeded with the one before."""
    seed = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else value.to_bytes(8, "little", signed=True)
        seed = xxhash.xxh64_intdigest(data, seed=seed)
    return seed - 2**64 if seed >= 2**63 else seed


def _anchors(text, k=5, s=2):
    words = [_hash(w) for w in text.split()]
    found = []
    for i in range(len(words) - k + 1):
        inner = [_hash(*words[j:j + s]) for j in range(i, i + k - s + 1)]
        if min(inner) in (inner[0], inner[-1]):
            found.append(_hash(*words[i:i + k]))
    return found or [_hash(text)]


def _likeness(a, b):
    return len(set(a) & set(b)) / len(set(a) | set(b))


def test_anchors_and_likeness_equal_plain_python(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdé", k=3)) for _ in range(60)]
    texts = ["", "one", "a b c d", "a b c d e", "same " * 30, " \n\t ", *(" ".join(rng.choices(words, k=n))
                                                                        for n in (6, 40, 200, 7, 90))]
    docs = spark.createDataFrame([(3 * k - 4, text) for k, text in enumerate(texts)], "doc_id long, text string")
    got = sorted(fingerprints.compare_with_edits(docs).collect())
    assert len(got) == len(texts)
    for k, row in enumerate(got):
        text, after = texts[k], texts[(k + 1) % len(texts)]
        half = len(text) // 2
        own, edited = _anchors(text), _anchors(text[:len(text) - half] + after[:half])
        assert row.fingerprint == "".join(f"{x & 0xFFFFFFFF:08X}" for x in own)
        assert row.edited_fingerprint == "".join(f"{x & 0xFFFFFFFF:08X}" for x in edited)
        assert row.near_edited == pytest.approx(_likeness(own, edited))
        assert row.near_next == pytest.approx(_likeness(own, _anchors(after)))
