"""The silver layer: typed, validated tables, deterministically deduplicated by business key."""
