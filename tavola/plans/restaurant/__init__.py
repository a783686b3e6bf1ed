"""Restaurant purchase and loyalty analyses (see ``queries``)."""

from tavola.plans.restaurant.queries import *
