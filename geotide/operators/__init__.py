"""DataFrame -> DataFrame operators: counts, audits, region joins, text features, models."""
