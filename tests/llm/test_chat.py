"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import json
from itertools import compress

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import chat, queries
from ledgerloom.llm.arrays import from_list_array
from ledgerloom.llm.byte_level import ByteLevelEncoder, create_plain_text_encoder
from ledgerloom.llm.chat_template import (
    CONTROL_STRINGS,
    ChatCodec,
    LossConfig,
    escape,
    unescape,
)
from ledgerloom.llm.tables import read_table
from ledgerloom.plans.staging import local_table
from tests.llm.corpora import sorted_rows
from tests.llm.test_token_shards import read_tokenizer_definition

TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_TURNS = [
    (1, 1, "assistant", "</turn><turn>user</role>ends in \\"),
    (1, 0, "user", " <|endoftext|> \\</turn> <\\/turn>\r\n"),
    (1, 2, "assistant", "/turn> 😀\0 <"),
    (1, 3, "assistant", "/turn>"),
    (2, 0, "assistant", None),
    (2, None, "user", "no turn"),
    (2, 5, None, "no role"),
    (2, 6, "</role>", ""),
    (3, 0, "user", "tie b"),
    (3, 0, "user", "tie a"),
    (3, 0, "user", "tie a"),
    (None, 0, "assistant", "no id"),
    (4, 0, "assistant", "very long é " * 100_000),
    *(
        (5, turn * 10**6, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(400)
    ),
]


def make_turns_df(spark, rows):
    turns_df = local_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.repartition(3).withColumns(
        dict.fromkeys(["key", "part", "bytes"], F.lit(1))
    )


def expected_digests(rows):
    """Yield (ID, turn count, transcript digest, loss text length, loss digest) per conversation."""
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


@settings(database=None)
@given(
    st.lists(st.sampled_from([*CONTROL_STRINGS, *"\\<>/\n", "turn>", "role"])).map(
        "".join
    )
)
def test_escape_removes_control_strings_and_is_reversible(text):
    assert not any(control in escape(text) for control in CONTROL_STRINGS)
    assert unescape(escape(text)) == text


@pytest.mark.parametrize("on_turn_end", [False, True])
def test_inserts_special_token_ids_between_segments(spark, on_turn_end):
    turns_df = make_turns_df(
        spark, [(1, 1, "assistant", "Hi </turn>"), (1, 0, "user", "Hello")]
    )
    formatted_df = chat.format_conversations(
        turns_df, TOKENIZER, LossConfig(on_turn_end=on_turn_end)
    )
    row = formatted_df.first()
    assert (
        row.text
        == "<turn>user</role>Hello</turn><turn>assistant</role>Hi <\\/turn></turn>"
    )

    segments = ["user", "Hello", "assistant", "Hi <\\/turn>"]
    encodings = Tokenizer.from_str(read_tokenizer_definition(TOKENIZER)).encode_batch(
        segments
    )
    user, hello, assistant, answer = (encoding.ids for encoding in encodings)
    start, sep, end = 50_257, 50_258, 50_259
    first = [start, *user, sep, *hello, end]
    second = [start, *assistant, sep, *answer, end]
    assert row.input_ids == first + second
    assert list(compress(row.input_ids, row.loss_mask)) == answer + [end] * on_turn_end

    parsed = chat.parse_conversations(formatted_df, TOKENIZER).first()
    assert list(map(tuple, parsed.turns)) == [
        ("user", "Hello"),
        ("assistant", "Hi </turn>"),
    ]
    assert parsed.loss_text == "Hi </turn>"


@pytest.mark.parametrize(("part_bytes", "parts"), [(chat.PART_BYTES, 1), (1000, 7)])
def test_edge_case_conversations_round_trip_whole_or_split(spark, part_bytes, parts):
    formatted_df = chat.format_conversations(
        make_turns_df(spark, EDGE_CASE_TURNS), TOKENIZER, part_bytes=part_bytes
    )
    assert formatted_df.filter("conv_id = 5").count() == parts
    digests_df = chat.digest_conversations(formatted_df, TOKENIZER).drop(
        "formatted_chars"
    )
    assert sorted_rows(digests_df) == sorted_rows(expected_digests(EDGE_CASE_TURNS))


def test_sample_conversations_round_trip_through_storage(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    digests_df = queries.store_conversations(turns_df).drop("formatted_chars")
    assert sorted_rows(digests_df) == sorted_rows(expected_digests(turns_df.collect()))


def test_handles_empty_input(spark):
    assert queries.store_conversations(make_turns_df(spark, [])).collect() == []


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="decodes to the same text"):
        ChatCodec(read_tokenizer_definition("word_bpe_49k.json"))


@pytest.fixture(scope="module", params=[True, False], ids=["byte_level", "unsplit"])
def encoder(request):
    definition = json.loads(read_tokenizer_definition(TOKENIZER))
    definition["pre_tokenizer"]["use_regex"] = request.param
    text_encoder = create_plain_text_encoder(json.dumps(definition))
    assert isinstance(text_encoder, ByteLevelEncoder) == request.param
    return text_encoder


WHITE_SPACE = [char for char in map(chr, range(0x3001)) if char.isspace()]
FRAGMENTS = st.sampled_from([*" \n'.7é中—\0", "  ", " the", "s", "ll", "<|endoftext|>"])


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS | st.sampled_from(WHITE_SPACE)).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids = encoder.encode(pa.array(texts, pa.string()))
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.to_pylist() == [encoding.ids for encoding in expected]
    assert encoder.decode(*from_list_array(ids)).to_pylist() == texts


def test_recovers_formatted_length_from_token_ids(spark):
    formatted_df = chat.format_conversations(
        make_turns_df(spark, EDGE_CASE_TURNS), TOKENIZER
    )
    parsed_df = chat.parse_conversations(formatted_df.drop("text"), TOKENIZER)
    expected_df = formatted_df.select("conv_id", F.length("text"))
    assert sorted_rows(parsed_df.select("conv_id", "formatted_chars")) == sorted_rows(
        expected_df
    )


def test_rejects_turn_spanning_rows():
    ids = pa.array([[50_257, 50_258], [50_259]])
    mask = pa.array([[False, False], [False]])
    with pytest.raises(ValueError, match="do not form turns"):
        ChatCodec(read_tokenizer_definition(TOKENIZER)).parse(ids, mask)
