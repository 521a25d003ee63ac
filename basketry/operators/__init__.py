"""DataFrame operators: baskets, the level-wise itemset miner and itemset operators."""
