"""PII detection and redaction using only SQL expressions.

High-recall regexes generate overlapping candidate spans (`candidates`). Gradient-boosted trees (`boosting`), trained
on annotated sentences (`examples`), classify each by its format and context. `redaction` combines these steps.
"""
