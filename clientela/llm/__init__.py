"""Operators that turn a raw text corpus into training data for language models.

Operators that compare rows or assign them positions are keyed by an integer id. They drop rows with a null
id and deduplicate by id (see :func:`clientela.llm.rows.deduplicate_by_id`). Row-wise operators process every
row regardless of its id. Extra input columns never affect an operator, whatever their names.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
