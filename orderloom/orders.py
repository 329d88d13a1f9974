"""Order constants shared by the change log and the governed source."""

# Valid order statuses. Only completed orders count towards revenue.
COMPLETED = "concluido"
STATUSES = (COMPLETED, "pendente", "cancelado")
