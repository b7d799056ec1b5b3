"""Purchase classifiers: bagged trees, boosted trees and a two-tower network."""
