"""DataFrame-to-DataFrame operators: subscriptions, model snapshots,
vectors, set similarity, density clustering and recommendation."""
