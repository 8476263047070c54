"""Models that use Spark aggregates as features and MLlib for distributed training."""
