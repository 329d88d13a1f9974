"""Secret keys for governed publishing. Keys are loaded from settings and have no defaults."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from orderloom.functions.crypto import SecretKey
from orderloom.settings import get_required_setting

SIGNING = "signing"
PSEUDONYM = "pseudonym"
NEXT_PSEUDONYM = "next_pseudonym"
ENCRYPTION = "encryption"


def get_configured_key(spark: SparkSession, purpose: str) -> SecretKey:
    """Load the key from the required ``secret.<purpose>`` setting."""
    return SecretKey(spark, get_required_setting(spark, f"secret.{purpose}").encode())


@dataclass(frozen=True)
class Keys:
    """Separate keys for each purpose, so sharing one does not compromise the others."""

    signing: SecretKey
    pseudonym: SecretKey
    encryption: SecretKey

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Keys:
        """Load the signing, pseudonymization and encryption keys from settings."""
        return cls(
            *[
                get_configured_key(spark, purpose)
                for purpose in (SIGNING, PSEUDONYM, ENCRYPTION)
            ]
        )
