"""Encode conversations as token ids with a loss mask, and decode them back.

A turn is rendered as `<turn>role</role>text</turn>`. The three control strings map to reserved
ids just past the tokenizer's vocabulary. These ids are inserted around the separately encoded
role and text, so input text can never produce one. To keep the rendered text unambiguous too,
backslashes in a role or text are doubled and control strings are escaped with a backslash after
their first character: `<\\/turn>`.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import (
    to_list_array,
    ranges_to_mask,
    from_list_array,
    lengths_to_offsets,
    segment_sums,
)
from ledgerloom.llm.byte_level import create_plain_text_encoder

CONTROL_STRINGS = ("<turn>", "</role>", "</turn>")

_NEEDS_BACKSLASH = re.compile(
    r"\\|"
    + "|".join(
        f"{control[0]}(?={re.escape(control[1:])})" for control in CONTROL_STRINGS
    )
)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_SEGMENTS_PER_TURN = 5
_TEXT_SEGMENT = 3


def escape(text: str) -> str:
    """Escape backslashes and control strings in `text`."""
    return _NEEDS_BACKSLASH.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse `escape`."""
    return _ESCAPED.sub(r"\1", text)


@dataclass(frozen=True)
class LossConfig:
    """Tokens to train on: the text of `roles`, plus their end-of-turn tokens if `on_turn_end`."""

    roles: tuple[str, ...] = ("assistant",)
    on_turn_end: bool = False


class ChatCodec:
    """Encodes and decodes conversations with a lossless tokenizer, such as byte-level BPE."""

    def __init__(self, definition: str):
        self._encoder = create_plain_text_encoder(definition)
        self.first_reserved_id = self._encoder.tokenizer.get_vocab_size()
        probe = pa.array([" Aé\r\n\t 中 "])
        if self._encoder.decode(*from_list_array(self._encoder.encode(probe))) != probe:
            raise ValueError(
                "chat formatting needs a tokenizer that decodes to the same text"
            )

    def assemble(
        self, conversations: pa.ListArray, loss: LossConfig
    ) -> dict[str, pa.Array]:
        """Build `text`, `input_ids` and `loss_mask` for each list of (`role`, `text`) structs."""
        turns = conversations.flatten()
        turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
        roles, texts = (
            _map_strings(escape, turns.field(name)) for name in ("role", "text")
        )
        control_tokens = to_list_array(
            np.arange(4), self.first_reserved_id + np.arange(3, dtype=np.int32)
        )
        encoded = self._encoder.encode(pa.concat_arrays([roles, texts]))
        segments = pa.concat_arrays([control_tokens, encoded])
        role_indices = len(control_tokens) + np.arange(len(turns))
        layout = np.broadcast_arrays(0, role_indices, 1, role_indices + len(turns), 2)
        segment_starts, ids = from_list_array(
            segments.take(np.column_stack(layout).ravel())
        )

        is_loss_role = pc.is_in(turns.field("role"), pa.array(loss.roles, pa.string()))
        loss_segments = (
            np.flatnonzero(is_loss_role) * _SEGMENTS_PER_TURN + _TEXT_SEGMENT
        )
        loss_ends = segment_starts[loss_segments + 1 + loss.on_turn_end]
        offsets = segment_starts[turn_offsets * _SEGMENTS_PER_TURN]
        turn_start, role_end, turn_end = CONTROL_STRINGS
        rendered_turns = pc.binary_join_element_wise(
            turn_start, roles, role_end, texts, turn_end, ""
        )
        return {
            "text": pc.binary_join(to_list_array(turn_offsets, rendered_turns), ""),
            "input_ids": to_list_array(offsets, ids),
            "loss_mask": to_list_array(
                offsets,
                ranges_to_mask(len(ids), segment_starts[loss_segments], loss_ends),
            ),
        }

    def parse(
        self, input_ids: pa.ListArray, loss_mask: pa.ListArray
    ) -> dict[str, pa.Array]:
        """Decode each list of token ids into a conversation.

        Return `formatted_chars` (the length of the rendered text), the unescaped `turns` and the
        unescaped `loss_text` selected by the loss mask.
        """
        (offsets, ids), (_, mask) = from_list_array(input_ids), from_list_array(
            loss_mask
        )
        is_text = ids < self.first_reserved_id
        control_positions = np.flatnonzero(~is_text)
        control_ordinals = np.arange(len(control_positions))
        control_offsets = np.searchsorted(control_positions, offsets)
        control_kinds = ids[control_positions] - self.first_reserved_id
        if (control_offsets % 3).any() or (control_kinds != control_ordinals % 3).any():
            raise ValueError("the reserved ids do not form turns")

        text_ids = ids[is_text]
        segments = self._encoder.decode(
            np.append(control_positions - control_ordinals, len(text_ids)), text_ids
        )
        roles, texts = (
            _map_strings(unescape, segments.filter(control_kinds == kind))
            for kind in (0, 1)
        )
        turns = pa.StructArray.from_arrays([roles, texts], ["role", "text"])
        char_counts = (
            pc.utf8_length(segments).to_numpy()
            + np.char.str_len(CONTROL_STRINGS)[control_kinds]
        )
        loss_positions = np.flatnonzero(mask & is_text)
        loss_texts = self._encoder.decode(
            np.searchsorted(loss_positions, offsets), ids[loss_positions]
        )
        return {
            "formatted_chars": pa.array(segment_sums(char_counts, control_offsets)),
            "turns": to_list_array(control_offsets // 3, turns),
            "loss_text": _map_strings(unescape, loss_texts),
        }


def _map_strings(func: Callable[[str], str], texts: pa.Array) -> pa.StringArray:
    return pa.array(list(map(func, texts.to_pylist())), pa.string())
