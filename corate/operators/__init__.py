"""DataFrame transformations.

The operators share a few common schemas:

* ratings: ``user_id, movie_id, rating``, one row per pair
* pairs, requests: ``user_id, movie_id``, one row per pair
* sets: ``id, member``, for example a movie and each user who rated it
* predictions: ``user_id, movie_id, prediction, source``

``cleaning`` builds the first two from raw rows. Operators may scan an input several times,
so pass a stored table or the result of ``materialize`` if the input is expensive to compute.
"""
