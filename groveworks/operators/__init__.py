"""DataFrame transformations and the models they fit and apply."""

from pyspark import cloudpickle

from groveworks.operators import histograms, scans, trees, voting

# Pickle these modules by value so their code ships with the tasks that use it.
for _module in (histograms, scans, trees, voting):
    cloudpickle.register_pickle_by_value(_module)
