"""Jobs for preparing language-model training text: archives, extraction, scoring, deduplication, mixing, tokens."""
