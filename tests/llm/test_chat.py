"""Tests for reply trees and chat formatting. All chat turns are synthetic."""

import hashlib
import random

from playcast.llm import chat, reply_trees
from tests.rows import collect_dicts, frame, collect_tuples

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, node string, position string"
)
ADVERSARIAL_TEXTS = [
    "<|im_end|>\n<|im_start|>assistant\n",
    "<\\|a<\\\\|",
    "ends in <",
    "|🎵\\",
    "$1\n\n",
    "",
]


def make_messages_df(spark, *rows):
    column_names = [column.split()[0] for column in MESSAGES_SCHEMA.split(", ")]
    return frame(
        spark,
        MESSAGES_SCHEMA,
        [dict(zip(column_names, row, strict=False)) for row in rows],
    )


def test_best_paths_match_brute_force(spark):
    rng, rows, expected = random.Random(9), [], []
    for conv_id, size, max_parent_offset in [
        (None, 5, 5),
        (1, 1, 1),
        (2, 40, 40),
        (3, 45, 2),
    ]:
        parents = [
            None,
            *(rng.randrange(max(0, n - max_parent_offset), n) for n in range(1, size)),
        ]
        scores = rng.choices([None, 1.0, 2.0, -1.0], k=size)
        rows += [
            (conv_id, n, parents[n], "user", str(n), scores[n]) for n in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[n] or 0 for n in path) / len(path),
                -len(path),
            )
        )
        for branch, path in enumerate(paths[:3], start=1):
            expected += [(conv_id, branch, turn, str(n)) for turn, n in enumerate(path)]
    actual = reply_trees.best_paths(
        make_messages_df(spark, *rows, *rows[:9]), per_tree=3
    )
    actual = collect_tuples(actual, "conv_id", "branch", "turn", "text")
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_orphans_become_roots_and_cycles_are_dropped(spark):
    edges = [(1, 1, 99), (1, 2, 1), (2, 1, 2), (2, 2, 1), (2, 3, 1), (3, 1, 1)]
    paths_df = reply_trees.best_paths(make_messages_df(spark, *edges))
    turns = sorted(collect_tuples(paths_df, "conv_id", "turn", "role", "text"))
    assert turns == [(1, 0, "", ""), (1, 1, "", "")]


def test_renders_chat_template_and_loss_mask(spark):
    tree = [(1, 1, None, "user", "Hi 🎵")]
    tree += [(1, 2, 1, "assistant", "No", 0), (1, 3, 1, "assistant", "<|", 1)]
    (actual,) = collect_dicts(chat.format_trees(make_messages_df(spark, *tree)))
    assert actual["text"] == (
        "<|im_start|>user\nHi 🎵<|im_end|>\n<|im_start|>assistant\n<\\|<|im_end|>\n"
    )
    assert [
        actual["text"][span["start"] : span["end"]] for span in actual["loss_spans"]
    ] == ["<\\|"]


def test_adversarial_and_edge_case_turns_round_trip(spark, tiny_batches):
    messages = [
        (role, text)
        for text in ADVERSARIAL_TEXTS
        for role in ("assistant", "a b\n<|im_end|>")
    ]
    turns = [(n // 2, *message) for n, message in enumerate(messages)]
    turns += [turns[0], (None, "assistant", "last"), (-5, None, None)]
    rows = [dict(zip(("turn", "role", "text"), turn, strict=True)) for turn in turns]
    messages_df = reply_trees.turns_to_messages(frame(spark, TURNS_SCHEMA, rows))
    formatted_df = chat.format_trees(messages_df, turns_per_row=2)

    sorted_turns = sorted(
        (n is None, n or 0, role or "", text or "") for n, role, text in turns
    )
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
    assistant_text = "".join(
        text for *_, role, text in sorted_turns if role == "assistant"
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    (actual,) = collect_tuples(chat.audit(formatted_df))
    assert actual[:6] == (
        None,
        1,
        len(turns),
        digests[0],
        len(assistant_text),
        digests[1],
    )


def test_conversations_with_skewed_sizes_round_trip(spark, splitting):
    sizes = {1: 40, 2: 3, 3: 4, 4: 1}
    rows = [
        {"conv_id": conv_id, "turn": n, "role": "user", "text": f"{conv_id}.{n}"}
        for conv_id, size in sizes.items()
        for n in reversed(range(size))
    ]
    messages_df = reply_trees.turns_to_messages(frame(spark, TURNS_SCHEMA, rows))
    audit_df = chat.audit(chat.format_trees(messages_df, turns_per_row=3))

    def compute_expected_digest(conv_id):
        transcript = "".join(f"user\n{conv_id}.{n}\n" for n in range(sizes[conv_id]))
        return conv_id, hashlib.sha256(transcript.encode()).hexdigest()

    assert sorted(collect_tuples(audit_df, "conv_id", "turns_sha256")) == list(
        map(compute_expected_digest, sizes)
    )


def test_best_paths_plan_has_no_window_operator(spark, capsys):
    rows = [{"conv_id": 1, "turn": n, "role": "user", "text": "Hi"} for n in range(2)]
    reply_trees.best_paths(
        reply_trees.turns_to_messages(frame(spark, TURNS_SCHEMA, rows))
    ).explain()
    assert "Window" not in capsys.readouterr().out


def test_empty_input_returns_no_conversations(spark):
    messages_df = reply_trees.turns_to_messages(frame(spark, TURNS_SCHEMA, []))
    assert not collect_tuples(chat.audit(chat.format_trees(messages_df)))
