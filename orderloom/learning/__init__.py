"""The delivery-delay model: cleaning, a leakage-free split, features, training, scoring."""
