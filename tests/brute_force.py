"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC

import numpy as np

from orderloom.governance import access
from tests.support import compact, hmac_sha256


def pairwise_auc(scores: Sequence[float | None], labels: Sequence[int]) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives, negatives = (
        np.array([s for s, y in zip(scores, labels) if s is not None and y == label])
        for label in (1, 0)
    )
    return (
        np.mean(positives[:, None] > negatives)
        + np.mean(positives[:, None] >= negatives)
    ) / 2


class ExactModel:
    """Reference features and logistic regression, fit on clean orders by Newton's method."""

    def __init__(
        self, train: Sequence[Mapping], clip_quantiles: Sequence[float] = (0.01, 0.99)
    ) -> None:
        features = _numeric_features(train)
        self._bounds = np.nanquantile(features, clip_quantiles, axis=0)
        self._medians = np.nanmedian(features.clip(*self._bounds), axis=0)
        self._has_gaps = np.isnan(features).any(axis=0)
        preprocessed = self.treated(train)
        self._means = preprocessed.mean(axis=0)
        self._spreads = preprocessed.std(axis=0)
        self._categories = sorted(
            {pair for order in train for pair in _categories(order)}
        )

        x = self._with_intercept(train)
        y = np.array([order["atrasou"] for order in train])
        penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
        self.weights = np.zeros(x.shape[1])
        for _ in range(15):
            p = _sigmoid(x @ self.weights)
            gradient = x.T @ (p - y)
            hessian = (x.T * (p * (1 - p))) @ x
            self.weights -= np.linalg.solve(
                hessian + penalty, gradient + penalty @ self.weights
            )

    def matrix(self, orders: Sequence[Mapping]) -> np.ndarray:
        scaled = (self.treated(orders) - self._means) / np.where(
            self._spreads, self._spreads, 1
        )
        one_hot = [
            [pair in _categories(order) for pair in self._categories]
            for order in orders
        ]
        return np.hstack([scaled, one_hot])

    def probabilities(self, orders: Sequence[Mapping]) -> np.ndarray:
        return _sigmoid(self._with_intercept(orders) @ self.weights)

    def _with_intercept(self, orders: Sequence[Mapping]) -> np.ndarray:
        return np.hstack([np.ones((len(orders), 1)), self.matrix(orders)])

    def treated(self, orders: Sequence[Mapping]) -> np.ndarray:
        features = _numeric_features(orders)
        missing_mask = np.isnan(features)
        imputed = np.where(missing_mask, self._medians, features.clip(*self._bounds))
        return np.hstack([imputed, missing_mask[:, self._has_gaps]])


def build_audit_chains(requests: Iterable[Mapping], key: bytes) -> list[tuple]:
    """Build HMAC-chained audit records sequentially, one per distinct request ID."""
    heads, records = {}, []
    for request_id, request in sorted(
        {r["solicitacao_id"]: r for r in requests}.items()
    ):
        seq, prev_signature = heads.get(request["pasta_id"], (1, "0" * 64))
        allowed = access.is_allowed(request["perfil"], request["acao"])
        payload = compact(
            {
                "seq": seq,
                "utc": request["enviada_utc"]
                .astimezone(UTC)
                .isoformat(timespec="microseconds"),
                "perfil": access.sanitize_role(request["perfil"]),
                "acao": request["acao"],
                "status": "sucesso" if allowed else "negado",
                "detalhes": {},
            }
        )
        signature = hmac_sha256(key, prev_signature + payload)
        records.append(
            (request["pasta_id"], seq, request_id, payload, prev_signature, signature)
        )
        heads[request["pasta_id"]] = (seq + 1, signature)
    return records


def fingerprint(rows: Iterable[Iterable]) -> str:
    """Return an order-independent checksum: the sum of each row's 15-hex-digit SHA-256 prefix."""
    digests = [
        hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in rows
    ]
    return str(sum(int(digest[:15], 16) for digest in digests))


def _numeric_features(orders: Sequence[Mapping]) -> np.ndarray:
    rows = []
    for order in orders:
        amount = order["valor_pedido"]
        quantity = order["quantidade"]
        order_date = order["data_pedido"]
        unit_price = amount / quantity if amount is not None and quantity else None
        rows.append(
            [
                amount,
                quantity,
                order["distancia_km"],
                unit_price,
                order_date and order_date.weekday(),
            ]
        )
    return np.array(rows, dtype=float)


def _categories(order: Mapping) -> list[tuple[str, str]]:
    return [(column, order[column] or "desconhecido") for column in ("canal", "regiao")]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
