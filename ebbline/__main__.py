from ebbline.cli import main

raise SystemExit(main())
