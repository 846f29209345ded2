"""Hard negative mining for contrastive training, pruned by score bounds along spanning trees of the anchors."""
