"""Branch deliveries: many small, independent working folders of unvalidated extract files.

The input has one row per file: ``delivery_id``, ``file_path``, ``modified_at`` and ``file_text``.
All deliveries run in a single plan; an invalid delivery is reported without blocking the others.
"""
