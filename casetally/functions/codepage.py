"""Encoding and decoding for single-byte code pages such as Windows-1250.

Spark supports only a few character sets unless a legacy flag is enabled for the whole session.
ISO-8859-1 is supported and maps every byte to the code point of the same value, so any other
single-byte code page can be converted to or from it with one `translate` call.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import decode, make_valid_utf8, regexp_replace, translate

from casetally.functions.columns import ColumnOrName, as_column

WINDOWS_1250 = "windows-1250"
SINGLE_BYTE_ENCODING = "ISO-8859-1"

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def decode_bytes(data: ColumnOrName, encoding: str = WINDOWS_1250) -> Column:
    """Decode bytes from a code page or UTF-8; invalid bytes become U+FFFD."""
    if codecs.lookup(encoding).name == "utf-8":
        return make_valid_utf8(as_column(data).cast("string"))
    replacements = {
        chr(byte): char
        for byte, char in enumerate(_get_code_page_chars(encoding))
        if char != chr(byte)
    }
    return _translate_chars(decode(data, SINGLE_BYTE_ENCODING), replacements)


def encode_as_latin1_chars(text: ColumnOrName, encoding: str = WINDOWS_1250) -> Column:
    """Translate text so that writing it as ISO-8859-1 produces its bytes in `encoding`.

    Characters that the code page cannot encode become question marks.
    """
    char_map = {
        char: chr(byte)
        for byte, char in enumerate(_get_code_page_chars(encoding))
        if char != _REPLACEMENT_CHAR
    }
    unmappable_pattern = (
        "[^" + "".join(f"\\u{ord(char):04x}" for char in char_map) + "]"
    )
    replacements = {char: byte for char, byte in char_map.items() if char != byte}
    return _translate_chars(regexp_replace(text, unmappable_pattern, "?"), replacements)


def _get_code_page_chars(encoding: str) -> str:
    """Return the 256 characters of a code page, in byte order."""
    chars = "".join(bytes([byte]).decode(encoding, "replace") for byte in range(256))
    if len("aé€ж語".encode(encoding, "replace")) != 5 or not chars[:128].isascii():
        raise ValueError(f"{encoding} is not a single-byte extension of ASCII")
    return chars


def _translate_chars(text: Column, replacements: dict[str, str]) -> Column:
    return translate(text, "".join(replacements), "".join(replacements.values()))
