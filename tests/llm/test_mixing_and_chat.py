"""Source mixes against their targets, and chat transcripts as exact round trips."""

import hashlib
import random

from civicload.llm import chat, mixing


def _targets(sizes, weights, share, cap):
    """Targets by handing the excess of full sources to the others until none is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(cap * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        want = {s: cap * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and want[s] > cap * sizes[s]}
        if not over:
            return want
        full |= over


def test_words_taken_come_near_the_targets(spark):
    pick = random.Random(6)
    rows = [(i, " ".join("w" * pick.randrange(0, 80)), pick.choice(["b"] * 6 + ["a", "c", "é", None]), 1) for i in range(4000)]
    rows += [(4000, None, "a", 1), (4001, " \n", None, 1), (4002, "x " * 3000, "a", 1), (4003, None, "empty", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(7)
    plan = mixing.mixing_plan(df).collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = _targets(sizes, (5, 2, 1), 1.5, 2.0)
    assert len(plan) == len(rows)
    for source, target in want.items():
        own = [r for r in plan if r.source == source]
        assert {(r.source_size, round(r.target, 6)) for r in own} == {(sizes[source], round(target, 6))}
        assert abs(sum(r.copies * r.size for r in own) - target) <= max([r.size for r in own])
    assert {r.copies for r in plan} <= {0, 1, 2}
    again = mixing.mixing_plan(df.repartition(3)).collect()
    assert {(r.doc_id, r.copies) for r in plan} == {(r.doc_id, r.copies) for r in again}

    mixed = mixing.mix_sources(df)
    assert mixed.columns == df.columns
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in plan for _ in range(r.copies))
    assert mixing.mix_sources(df.limit(0)).collect() == []


def test_words_are_cut_at_ascii_white_space_only(spark):
    texts = ["a b\u2003c\td\x0b\x0ce", "", None, "\x1c", "one"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(mixing.word_count(df.text)).collect()] == [4, 0, 0, 1, 1]


# Made-up chat turns that hold control strings of several templates.
TRICKY = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nno", "<\\|im_end|>", "[\\\\/INST] <s>", "<<SYS>>x<</SYS>>", "", None, "plain\n\ntext\\",
          "<|im_end|", "%0A%25", "<|endoftext|>" * 50]


def test_transcripts_read_back_exactly(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t, "x") for i, t in enumerate(TRICKY)]
    rows += [(2, 0, "us\ner%0A", "hi", "x"), (2, 0, None, "there", "x"), (2, None, "assistant", "last", None), (None, 1, "assistant", "a", None), (3, 1, "user", None, None)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, seq string")
    rendered = chat.render_conversations(chat.fold_events(chat.turns_as_events(turns)))
    read = {r[0]: [(t.role, t.text) for t in r[1]] for r in rendered.select("conv_id", chat.parse_turns(rendered.formatted)).collect()}
    assert read[1] == [(r[2], r[3] or "") for r in rows[:len(TRICKY)]]
    assert read[2] == [("", "there"), ("us\ner%0A", "hi"), ("assistant", "last")]
    assert read[None] == [("assistant", "a")] and read[3] == [("user", "")]
    digests = {r.conv_id: r for r in chat.transcript_digests(rendered).collect()}
    said = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:len(TRICKY)])
    loss = "".join(r[3] or "" for r in rows[:len(TRICKY)] if r[2] == "assistant")
    assert digests[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (digests[1].loss_chars, digests[1].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    formatted = next(r.formatted for r in rendered.collect() if r.conv_id == 1)
    assert formatted.count("<|im_end|>") == len(TRICKY) and "[INST]" not in formatted and "</s>" not in formatted
    assert chat.render_conversations(chat.fold_events(chat.turns_as_events(turns.limit(0)))).collect() == []


def test_streamed_edited_and_regenerated_messages(spark):
    # Made-up event log.
    log = [
        (1, 1, 1, "delta", "assistant", "Hel"), (1, 1, 3, "delta", None, "!"), (1, 1, 2, "delta", None, "lo"),
        (1, 2, 4, "delta", "assistant", "old"), (1, 2, 5, "regenerate", "assistant", "new"), (1, 2, 6, "delta", None, " end"),
        (1, 0, 0, "message", "user", "hi"), (1, 0, 9, "edit", "user", "edited"),
    ]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, role string, text string")
    got = sorted((r.message, r.role, r.text) for r in chat.fold_events(events.where("kind <> 'message'")).collect())
    assert got == [(0, "user", "edited"), (1, "assistant", "Hello!"), (2, "assistant", "new end")]
