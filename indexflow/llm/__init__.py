"""Preparing training corpora: deduplication, quality, mixing, tokens, chats and web archives."""
