"""Query plan helpers that keep work distributed: ranking, skewed joins, graph algorithms and checkpointing."""
