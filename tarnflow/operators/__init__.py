"""DataFrame-to-DataFrame transformations.

Every operator assumes skewed data, where one hot key may hold a third of all rows. Hot keys are
pre-aggregated before a shuffle, split into buckets or salted, and window partitions are always
bounded in size.
"""
