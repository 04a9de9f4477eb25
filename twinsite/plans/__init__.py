"""Read-only reports, organized by subject.

In each subpackage, the topic modules define DataFrame transformations, ``queries`` applies them to the
tables in a data directory, and the ``.sql`` files provide equivalent queries in plain SQL.
"""
