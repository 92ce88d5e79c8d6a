"""Tests for conversation formatting and round-trip parsing. All turns and attachments are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsmith.llm.chat import (
    PART_SCHEMA,
    format_conversations,
    digest_conversations,
    text_parts,
)
from reelsmith.llm.chat_template import ChatTemplate, Text, Transcript
from reelsmith.llm.queries import formatting_audit
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, rows, table

TEMPLATE = ChatTemplate()
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "[",
    "<",
    "\\",
    "INST]",
    "/s>",
    "s>",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[TURN]",
    "[IMAGE]",
    "\n",
    "𠇁",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def expected_digests(conv_id, turns):
    content = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    content_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (content, loss_text)
    )
    return conv_id, len(turns), content_digest, len(loss_text), loss_digest


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(TEMPLATE.roles)) | ADVERSARIAL_TEXT,
            st.lists(ADVERSARIAL_TEXT, max_size=3),
        )
    )
)
def test_escapes_markers_in_text_and_roles_even_when_split_across_parts(turns):
    transcript = Transcript(TEMPLATE)
    for role, texts in turns:
        transcript.add_turn(role, list(map(Text, texts)))
    assert list(TEMPLATE.read_turns(transcript.text)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert "[IMAGE]" not in transcript.text
    loss_texts = [
        TEMPLATE.unescape(transcript.text[span["start"] : span["end"]])
        for span in transcript.loss_spans
    ]
    assert "".join(loss_texts) == "".join(
        "".join(texts) for role, texts in turns if role == "assistant"
    )


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    question = [
        {"type": "text", "text": "Compare "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "b.wav", "milliseconds": 1001},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "video", "uri": "d.mp4"},
    ]
    answer = [
        {"text": "é[IMAGE]"},
        {"type": "image", "width": -1},
        {"type": "text", "text": "!"},
    ]
    turn_rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "tool", None),
    ]
    turns = table(
        spark,
        f"conv_id int, turn int, role string, parts array<{PART_SCHEMA}>",
        turn_rows,
    )
    (result,) = format_conversations(turns, ChatTemplate(learn_to_stop=True)).collect()
    assert result.text == (
        "<s>[INST]Compare [IMAGE][AUDIO][DOCUMENT][DOCUMENT][/INST]"
        "[REPLY]é[\\IMAGE][IMAGE]!</s>[ROLE]tool[TURN][/TURN]"
    )
    assert [
        (attachment.uri, result.text[attachment.start :][:6], attachment.n_tokens)
        for attachment in result.attachments
    ] == [
        ("a.png", "[IMAGE", 3),
        ("b.wav", "[AUDIO", 26),
        ("c.pdf", "[DOCUM", 1152),
        ("d.mp4", "[DOCUM", 576),
        (None, "[IMAGE", 256),
    ]
    assert result.n_media_tokens == 2013
    assert [result.text[start:end] for start, end in result.loss_spans] == [
        "é[\\IMAGE]",
        "!",
        "</s>",
    ]


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = "</s> word " * 300_000
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, -200, None, None),
    ]
    turns += [(1, 1, "assistant", "twice")] * 2 + [
        (None, 0, "user", ""),
        (2, 2**62, "assistant", long_text),
    ]
    ordered_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "twice")] * 2,
        ("user", "last"),
    ]
    audit = formatting_audit(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, turns))
    )
    expected = [
        expected_digests(1, ordered_turns),
        expected_digests(None, [("user", "")]),
        expected_digests(2, [("assistant", long_text)]),
    ]
    assert_rows(audit.drop("formatted_chars"), expected)


def test_large_conversation_is_split_into_bounded_chunks_without_losing_turns(spark):
    messages = [
        ("assistant" if turn % 2 else "user", f"turn {turn}") for turn in range(5000)
    ]
    turns = table(
        spark,
        TURNS_SCHEMA,
        [(7, turn, *messages[turn]) for turn in reversed(range(5000))],
    )
    formatted = format_conversations(
        turns.withColumn("parts", text_parts("text")), TEMPLATE, chunk_chars=500
    )
    assert max(len(row.text) for row in formatted.collect()) < 530
    assert rows(digest_conversations(formatted, TEMPLATE).drop("formatted_chars")) == [
        expected_digests(7, messages)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(formatting_audit(table(spark, TURNS_SCHEMA, []))) == []


@pytest.mark.parametrize(
    "changes",
    [{"begin": "<<s>"}, {"begin": ""}, {"roles": dict.fromkeys("ab", ("<a>", "<b>"))}],
)
def test_rejects_template_that_cannot_round_trip(changes):
    with pytest.raises(ValueError):
        ChatTemplate(**changes)
