"""Cross-session customer analytics: orders, attribution, retention and identity resolution."""
