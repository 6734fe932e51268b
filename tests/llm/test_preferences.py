"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from os.path import commonprefix

from pyspark.sql import functions as F

from almoner.llm.preferences import ChatTemplate, format_preferences, collect_turns
from tests.support import make_df, collect_sorted_rows

TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIR_SCHEMA = f"pair long, part int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
PLAIN = ChatTemplate("[", "] ", ";")
ASK = ("user", "Ready? 😀")
YES = ("assistant", "Yes.")
NO = ("assistant", "No.")


def collect_formatted_pairs(spark, pairs, **options) -> list[dict]:
    result = format_preferences(make_df(spark, PAIR_SCHEMA, pairs), PLAIN, **options)
    return result.orderBy("pair", "part").toArrow().to_pylist()


def render(turns) -> str:
    return "".join(f"[{role}] {text};" for role, text in turns)


def extract_loss_spans(row: dict, side: str) -> list[str]:
    return [
        row[f"{side}_completion"][span["start"] : span["end"]]
        for span in row[f"{side}_mask"]
    ]


def test_shared_prefix_becomes_prompt_and_loss_mask_covers_only_assistant_turns(spark):
    [row] = collect_formatted_pairs(
        spark, [(1, 0, [ASK, YES, ASK, YES, ASK, NO], [ASK, YES, ASK, NO, ASK, NO])]
    )
    assert row["shared_turns"] == 3 and row["usable"]
    assert row["prompt"] == "[user] Ready? 😀;[assistant] Yes.;[user] Ready? 😀;"
    assert (
        row["rejected_completion"]
        == "[assistant] No.;[user] Ready? 😀;[assistant] No.;"
    )
    assert extract_loss_spans(row, "chosen") == ["Yes.;", "No.;"]


def test_multipart_pairs_match_brute_force_on_full_conversations(spark):
    rng, full_pairs, parts = random.Random(7), {}, []
    for pair_id in [None, *range(150)]:
        prefix = rng.choices([ASK, YES, NO], k=rng.randrange(7))
        sides = [prefix + rng.choices([ASK, YES], k=rng.randrange(6)) for _ in range(2)]
        full_pairs[pair_id] = sides
        parts += [
            (pair_id, n, *(side[2 * n : 2 * n + 2] for side in sides)) for n in range(6)
        ]
    rows = collect_formatted_pairs(spark, parts, parts_of="pair")
    for pair_id, sides in full_pairs.items():
        pair_rows, shared_turns = [
            row for row in rows if row["pair"] == pair_id
        ], commonprefix(sides)
        assert "".join(row["prompt"] for row in pair_rows) == render(shared_turns)
        for name, turns in zip(("chosen", "rejected"), sides):
            completion = turns[len(shared_turns) :]
            assert "".join(row[f"{name}_completion"] for row in pair_rows) == render(
                completion
            )
            expected_spans = [
                f"{text};" for role, text in completion if role == "assistant"
            ]
            assert [
                text for row in pair_rows for text in extract_loss_spans(row, name)
            ] == expected_spans


def test_edge_case_pairs(spark):
    long_turn = ("assistant", "x" * 2_000_000)
    pairs = [
        (1, 0, None, None),
        (2, 0, [ASK, YES], [ASK, YES]),
        (3, 0, [ASK, YES], [ASK]),
        (4, 0, [None, ("assistant", None)], [(None, ""), long_turn]),
        (4, 0, [None, ("assistant", None)], [(None, ""), long_turn]),
    ]
    rows = collect_formatted_pairs(spark, pairs)
    assert [(row["shared_turns"], row["usable"]) for row in rows] == [
        (0, False),
        (2, False),
        (1, False),
        (1, True),
        (1, True),
    ]
    assert rows[3]["prompt"] == "[unknown] ;" and extract_loss_spans(
        rows[3], "chosen"
    ) == [";"]
    assert extract_loss_spans(rows[3], "rejected") == [f"{long_turn[1]};"]


def test_preserves_extra_columns_and_uses_no_python_udfs(spark, capsys):
    extra_columns = ("others", "first", "differed_before", "Prompt", "a.b")
    pairs = make_df(spark, PAIR_SCHEMA, [(1, 0, [ASK, YES], [ASK, NO])])
    pairs = pairs.select("*", *(F.lit(7).alias(name) for name in extra_columns))
    result = format_preferences(pairs, PLAIN, parts_of="pair")
    actual = collect_sorted_rows(result, "others", "differed_before", "`a.b`", "prompt")
    assert actual == [(7, 7, 7, render([ASK]))]
    assert format_preferences(pairs.select("chosen", "rejected")).first().usable
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_collects_turns_in_order_into_bounded_parts(spark):
    rows = [
        (1, 2, *NO),
        (1, 1, *YES),
        (1, 1, *YES),
        (1, 1, *NO),
        (1, None, *ASK),
        (None, 0),
    ]
    turns = make_df(spark, "conv_id long, turn long, role string, text string", rows)
    assert collect_sorted_rows(
        collect_turns(turns, 2), "conv_id", "part", "turns.text"
    ) == [
        (None, 0, [None]),
        (1, 0, [ASK[1], "No.", "Yes."]),
        (1, 1, ["No."]),
    ]


def test_empty_input(spark):
    assert collect_formatted_pairs(spark, [], parts_of="pair") == []
