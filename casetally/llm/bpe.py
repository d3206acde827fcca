"""Byte-level BPE encoding and decoding.

Each row is streamed in chunks through the encoder or decoder in `casetally.llm.transducer`, with
no shuffle. Document ids and duplicate rows have no effect, and output columns overwrite input
columns of the same name. The vocabulary is broadcast at its file size, regardless of the corpus.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from casetally.llm.tasks import add_text_columns, ship_library
from casetally.llm.transducer import Decoder, Encoder, MergeList
from casetally.sources.files import Location

_CHUNK_SIZE = 1 << 12


class TokenizerFile:
    """A tokenizer's JSON file, loaded from a local path or any storage URI.

    Defaults to `byte_bpe_50k.json` in `TOKENIZER_DIR`. Only the JSON text is sent to executors;
    the much larger lookup tables are built lazily where they are used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise RuntimeError("name a tokenizer file, or set TOKENIZER_DIR")
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        if "://" in path:
            self.content = Location(spark, path).read_text()
        else:
            self.content = Path(path).read_text("utf-8")

    @cached_property
    def merges(self) -> MergeList:
        return MergeList.from_json(self.content)


def encode_texts(
    docs: DataFrame, tokenizer: TokenizerFile, decode: bool = False
) -> DataFrame:
    """Add `token_ids` for each `text` and, if `decode` is set, the round-trip `decoded` text.

    Null text is treated as empty and has no tokens. Special token strings in the text are encoded
    as those tokens; no special tokens are added automatically.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> dict:
        encoder = Encoder(tokenizer_bc.value.merges)
        decoder = Decoder(tokenizer_bc.value.merges)
        ids = [
            list(chain.from_iterable(_feed_chunks(text, encoder.feed)))
            for text in texts.to_pylist()
        ]
        return {
            "token_ids": ids,
            "decoded": ("".join(_feed_chunks(tokens, decoder.feed)) for tokens in ids),
        }

    output_schema = (
        "token_ids ARRAY<INT>, decoded STRING" if decode else "token_ids ARRAY<INT>"
    )
    return add_text_columns(docs, encode, output_schema)


def decode_ids(df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. A null array decodes to an empty string."""
    ship_library(df.sparkSession)
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        decoder = Decoder(tokenizer_bc.value.merges)
        texts = (
            "".join(_feed_chunks(ids.as_py() or [], decoder.feed)) for ids in token_ids
        )
        return pa.array(texts, pa.string())

    return df.withColumn("decoded", decode("token_ids"))


def _feed_chunks(
    items: Sequence, feed: Callable[[Sequence, bool], Sequence]
) -> Iterator[Sequence]:
    for start in range(0, len(items), _CHUNK_SIZE):
        yield feed(
            items[start : start + _CHUNK_SIZE], start + _CHUNK_SIZE >= len(items)
        )
