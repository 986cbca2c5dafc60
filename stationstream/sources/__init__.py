"""Sources: the feed tables, the topic (Kafka or a folder stand-in), the provider."""
