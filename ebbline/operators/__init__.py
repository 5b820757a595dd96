"""DataFrame-to-DataFrame transformations. They do not read inputs or publish outputs.

Many accept grouping columns that split the rows into independent groups, such as ``("source",)`` to
process each workbook separately. By default all rows form a single group.
"""
