"""Token counting for text columns using pretrained tokenizers."""

import base64
import hashlib
from collections.abc import Callable, Iterator
from pathlib import PurePosixPath

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from riskloom.sources.files import Location

# Pre-tokenisation regex used by the public byte-level BPE vocabularies; rank files do not include it.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex engine overflows on much longer character runs, so texts are tokenised in chunks up to this size.
MAX_CHUNK_CHARS = 100_000

TokenCounter = Callable[[str], int]


def _chunk_text(text: str) -> Iterator[str]:
    """Split text before whitespace to preserve token boundaries, or at the size limit if that is not possible."""
    start = 0
    while len(text) - start > MAX_CHUNK_CHARS:
        end = text.rfind(" ", start + 1, start + MAX_CHUNK_CHARS)
        end = start + len(text[start:end].rstrip()) if end > 0 else start
        end = end if end > start else start + MAX_CHUNK_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


def _load_tiktoken_counter(content: bytes) -> TokenCounter:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: sum(
        len(encoding.encode_ordinary(chunk)) for chunk in _chunk_text(text)
    )


def _load_huggingface_counter(content: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}


class Tokenizer:
    """Loads a tiktoken, Hugging Face or SentencePiece vocabulary from any file system Spark supports.

    ``version`` combines the file name with a content hash, so modifying the file produces a new version.
    """

    def __init__(self, spark: SparkSession, path: str):
        vocab_path = PurePosixPath(path)
        if vocab_path.suffix not in _COUNTER_LOADERS:
            raise ValueError(
                f"A tokenizer file ends in one of {', '.join(_COUNTER_LOADERS)}: {path}"
            )
        content = Location(spark, path).read_bytes()
        self.version = f"{vocab_path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        self._load = _COUNTER_LOADERS[vocab_path.suffix]
        self._content = spark.sparkContext.broadcast(content)

    def count(self, text: Column) -> Column:
        """Count the tokens in ``text``, returning 0 for null. Special tokens are encoded as ordinary text."""
        load_counter = self._load
        vocab_broadcast = self._content

        @arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_counter = load_counter(vocab_broadcast.value)
            for batch in batches:
                yield pa.array(
                    [token_counter(value.as_py() or "") for value in batch], pa.int64()
                )

        return count_tokens(make_valid_utf8(text))
