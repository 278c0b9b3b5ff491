"""Clustering algorithms: k-means in any dimension, and density-based, single-linkage and complete-linkage in 2D.

Points are rows ``(id, x, y)`` with a unique 64-bit id and finite coordinates. Distance is Euclidean.
"""
