"""Tests for chat formatting. All turns and attachments defined here are synthetic."""

import hashlib
import re
from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prodrome.llm import chat, queries
from prodrome.llm.corpus import ddl_to_arrow_schema
from prodrome.runtime import materialize, create_local_dataframe
from tests.support import assert_same_rows, to_rows, rows_read, read_table_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *"<\\/>\né ",
    "turn",
    "role",
    "</turn>\n",
    "<turn><role>",
    "</role>\n",
    "<image 1/>",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def compute_digests(rows):
    """Compute the expected digests for each conversation. ``rows`` must already be sorted."""
    expected = []
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        values = (conv_id, len(turns), turns_digest, len(loss_text), loss_digest)
        expected.append(
            dict(
                zip(
                    ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"),
                    values,
                )
            )
        )
    return expected


@given(
    st.lists(
        st.tuples(
            st.one_of(st.just("assistant"), ADVERSARIAL_TEXTS),
            st.lists(ADVERSARIAL_TEXTS, max_size=3),
        ),
        max_size=4,
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_escaping_prevents_turn_injection(turns):
    visitor = chat.SegmentFormatter(chat.TokenRates(), frozenset({"assistant"}))
    for role, texts in turns:
        visitor.visit_turn(
            {
                "turn": 0,
                "role": role,
                "parts": [{"type": "text", "text": text} for text in texts],
            }
        )
    result = visitor.result()
    assert chat.parse_turns(result["formatted"]) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    loss_texts = [
        chat.unescape(result["formatted"][span["start"] : span["end"]])
        for span in result["loss_spans"]
    ]
    assert loss_texts == [
        text
        for role, texts in turns
        if role == "assistant" and (text := "".join(texts))
    ]
    assert "<image" not in result["formatted"]


@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "<turn><role>user</role>\n"]), max_size=30
    ).map("".join)
)
@settings(max_examples=500, deadline=None, database=None)
def test_malformed_turn_ends_at_first_closing_tags(text):
    turns = re.findall(r"<turn><role>(.*?)</role>\n(.*?)</turn>\n", text, re.DOTALL)
    assert chat.parse_turns(text) == [
        (chat.unescape(role), chat.unescape(content)) for role, content in turns
    ]


def test_columnar_conversion_preserves_nulls_empty_values_and_large_ids(spark):
    parts = [
        {"type": "text", "text": "é\0😀"},
        None,
        {},
        {"type": "audio", "text": "", "seconds": float("nan")},
    ]
    records = [
        {
            "conv_id": 2**63 - 1,
            "parts": parts,
            "more": {"is_kept": False, "raw": b"\xff", "nothing": {}},
        },
        {},
        {"conv_id": 0, "parts": [], "more": {}},
        {"conv_id": -7, "parts": [{"width": 0, "seconds": 1.5}]},
    ]
    struct_type = "struct<is_kept: boolean, raw: binary, nothing: struct<>>"
    batch = pa.RecordBatch.from_pylist(
        records,
        ddl_to_arrow_schema(
            f"conv_id bigint, parts {chat.PARTS_TYPE}, more {struct_type}"
        ),
    )
    for batch_slice in (batch, batch[1:], batch[2:3], batch[:0]):
        assert repr(chat._to_python_list(batch_slice.to_struct_array())) == repr(
            batch_slice.to_pylist()
        )


def test_attachments_become_ordered_placeholders(spark):
    user_parts = [
        {"type": "text", "text": "Is <image 1/> in "},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "document", "uri": "vet.pdf", "pages": 2},
    ]
    assistant_parts = [
        {"text": "Yes:"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "text", "text": "é"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns = create_local_dataframe(
        spark,
        rows,
        f"conv_id bigint, turn bigint, role string, parts {chat.PARTS_TYPE}",
    )
    (result,) = to_rows(chat.format_conversations(turns))
    text = result["formatted"]
    assert text == (
        "<turn><role>user</role>\nIs <\\image 1/> in <image 1/><audio 2/><document 3/></turn>\n"
        "<turn><role>assistant</role>\nYes:<audio 4/>é</turn>\n<turn><role>user</role>\n</turn>\n"
    )
    assert [text[span["start"] : span["end"]] for span in result["loss_spans"]] == [
        "Yes:",
        "é",
    ]
    attachments = [
        (item["uri"], item["turn"], item["n_tokens"], text[item["start"] :][:8])
        for item in result["attachments"]
    ]
    assert attachments == [
        ("cat.png", 0, 3, "<image 1"),
        ("purr.wav", 0, 38, "<audio 2"),
        ("vet.pdf", 0, 512, "<documen"),
        (None, 1, 256, "<audio 4"),
    ]
    assert result["attachment_tokens"] == 809


def test_attachment_numbering_continues_across_segments(spark):
    turn_numbers = [3, 255, 256, 256, 256, 700, None]
    rows = [
        (conv_id, turn, "user", [{"type": "image"}] * (turn != 3))
        for conv_id in (1, None)
        for turn in turn_numbers
    ]
    turns = create_local_dataframe(
        spark,
        rows,
        f"conv_id bigint, turn bigint, role string, parts {chat.PARTS_TYPE}",
    )
    for size in (1, 2, 256):
        segments = chat.format_conversations(turns, turns_per_segment=size).orderBy(
            "conv_id", "segment", "overflow"
        )
        contents = [
            content
            for _, content in chat.parse_turns(
                "".join(row["formatted"] for row in to_rows(segments))
            )
        ]
        assert contents == ["", *(f"<image {number}/>" for number in range(1, 7))] * 2


def test_text_only_turns_are_scanned_once(spark):
    rows = [
        (None, None, None, None),
        *[(1, 0, "assistant", "again")] * 2,
        (2, 0, "user", ""),
    ]
    turns = materialize(create_local_dataframe(spark, rows, TURNS_SCHEMA))
    expected = compute_digests(rows)
    with rows_read(spark) as counts:
        assert_same_rows(queries.chat_digests(turns).select(*expected[0]), expected)
    assert sum(counts) == len(rows)


def test_attachment_count_prunes_text_field(spark, capsys):
    rows = [(1, 0, "user", [{"type": "image"}, {"type": "text", "text": "Look."}])]
    turns = materialize(
        create_local_dataframe(
            spark,
            rows,
            f"conv_id bigint, turn bigint, role string, parts {chat.PARTS_TYPE}",
        )
    )
    chat.format_conversations(turns).explain("formatted")
    assert "parts:array<struct<type:string>>" in capsys.readouterr().out


def test_template_control_strings_round_trip(spark):
    rows = [
        (-7, turn, role, r"\### Assistant: </turn> ok")
        for turn, role in enumerate(("user", "assistant"))
    ]
    expected = compute_digests(rows)
    assert_same_rows(
        queries.chat_digests(create_local_dataframe(spark, rows, TURNS_SCHEMA)).select(
            *expected[0]
        ),
        expected,
    )


def test_edge_case_and_long_conversations_round_trip(spark):
    rows = [
        (None, 0, "user", "no id"),
        (1, -300, None, None),
        (1, 0, "assistant", "a"),
        (1, 0, "assistant", "a"),
    ]
    rows += [(1, 0, "assistant", "b </turn>\n"), (1, 0, "user", "")]
    rows += [(1, 5, "assistant", "x" * 500_000), (1, None, "assistant", "z")]
    rows += [(2, turn, "assistant", f"turn {turn}") for turn in range(1000)] + [
        (3, 7, "user", "again")
    ] * 600
    turns = create_local_dataframe(spark, rows[::-1], TURNS_SCHEMA).withColumns(
        dict.fromkeys(("segment", "parts"), F.lit(1))
    )
    expected = compute_digests(rows)
    assert_same_rows(queries.chat_digests(turns).select(*expected[0]), expected)
    assert (
        chat.format_conversations(turns, chat.text_to_parts())
        .agg(F.max("n_turns"))
        .first()[0]
        == 256
    )
    assert queries.chat_digests(turns.limit(0)).collect() == []


def test_sample_conversations_round_trip(spark, sample_dir):
    expected = compute_digests(
        sorted(
            tuple(row.values()) for row in read_table_rows(sample_dir, "conversations")
        )
    )
    actual = queries.chat_digests(
        queries.read_table(spark, sample_dir, "conversations")
    )
    assert_same_rows(actual.select(*expected[0]), expected)
