"""HMAC and authenticated encryption using built-in Spark expressions instead of UDFs."""

from __future__ import annotations

import hashlib
import hmac
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    concat,
    lit,
    sha2,
    try_aes_decrypt,
    unhex,
)

from orderloom.runtime import create_literal_df

# SHA-256 block size and the ipad/opad bytes from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


@dataclass(frozen=True)
class SecretKey:
    """A secret key for use in column expressions.

    The key is passed to executors through a scalar subquery. A literal would appear in query
    plans and leak into event logs and error messages.
    """

    spark: SparkSession
    material: bytes = field(repr=False)

    def sign(self, message: bytes) -> str:
        """Return the lowercase hex HMAC-SHA256 of a small in-memory message."""
        return hmac.new(self.material, message, hashlib.sha256).hexdigest()

    def hmac(self, text: Column) -> Column:
        """Return the lowercase hex HMAC-SHA256 of a string column's UTF-8 bytes."""
        inner_block, outer_block = self._padded_blocks
        inner_hash = sha2(concat(inner_block, text.cast("binary")), 256)
        return sha2(concat(outer_block, unhex(inner_hash)), 256)

    def encrypt(self, plaintext: Column) -> Column:
        """Encrypt with AES-256-GCM. A random nonce gives equal inputs different ciphertexts."""
        return aes_encrypt(plaintext, self._aes_key, lit("GCM"))

    def decrypt(self, ciphertext: Column) -> Column:
        """Decrypt the output of ``encrypt``. A wrong key or modified ciphertext fails the job."""
        return aes_decrypt(ciphertext, self._aes_key, lit("GCM"))

    def try_decrypt(self, ciphertext: Column) -> Column:
        """Like ``decrypt``, but return null on failure."""
        return try_aes_decrypt(ciphertext, self._aes_key, lit("GCM"))

    @cached_property
    def _padded_blocks(self) -> list[Column]:
        exceeds_block_size = len(self.material) > _BLOCK_BYTES
        key = (
            hashlib.sha256(self.material).digest()
            if exceeds_block_size
            else self.material
        )
        block = key.ljust(_BLOCK_BYTES, b"\0")
        return [
            self._hidden(bytes(b ^ pad for b in block))
            for pad in (_INNER_PAD, _OUTER_PAD)
        ]

    @cached_property
    def _aes_key(self) -> Column:
        return self._hidden(hashlib.sha256(self.material).digest())

    def _hidden(self, value: bytes) -> Column:
        return create_literal_df(
            self.spark, "secret binary", [{"secret": value}]
        ).scalar()
