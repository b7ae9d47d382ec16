"""DataFrame transformations.

Ids may be numeric or strings; operators preserve the input type. Operators aggregate samples
on the map side before any join or window, so a skewed job, node or file that holds a large
share of all rows never ends up in a single task.
"""
