"""Parsing of token ranks from byte-level BPE vocabulary files."""

from __future__ import annotations

import base64
import json


def parse_ranks(filename: str, content: bytes) -> dict[bytes, int]:
    if filename.endswith(".json"):
        ranks = _extract_model_ranks(json.loads(content)["model"])
    else:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{filename} lacks a token for some byte")
    return ranks


def _extract_model_ranks(model: dict) -> dict[bytes, int]:
    # The JSON format stores printable Latin-1 bytes as is and maps the rest to code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    merged_ids = [model["vocab"][token] for token in merged_tokens]
    if merged_ids != sorted(merged_ids) or model.get("end_of_word_suffix"):
        raise ValueError(
            "the vocabulary must be a byte-level BPE whose ids follow its merges"
        )
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
