import os
import pathlib

# Python workers of a local session import the package from here.
_ROOT = str(pathlib.Path(__file__).parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([_ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])
