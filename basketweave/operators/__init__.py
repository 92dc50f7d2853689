"""Mining operators implemented as DataFrame transformations.

Two schemas are used throughout. *Baskets* have a unique ``basket_id`` and a string array ``items``.
*Itemsets* have a sorted array ``items`` and a ``support``, the number of baskets containing the set.
"""
