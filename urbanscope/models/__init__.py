"""Models of venue popularity: features, naive Bayes, principal components
and a tree-shaped Bayesian network."""
